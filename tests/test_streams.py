"""Streaming jobs equal the same rules applied to the whole message table at once."""

from __future__ import annotations

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from helpers import bag, spark_rows
from listing_analytics.plans import messages
from listing_analytics.sources import feeds
from listing_analytics.schemas import FEEDS
from listing_analytics.streaming import business_stream, tip_stream
from listing_analytics.plans import lines


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def batch_accepted(spark, source):
    return tip_stream.accepted_messages(tip_stream.distinct_messages(feeds.tip_messages(spark, source)))


def test_ingest_and_dead_letter(spark, source):
    assert bag(spark_rows(tip_stream.ingest_tip_stream(spark, source))) == bag(spark_rows(batch_accepted(spark, source)))
    raw = pd.read_parquet(f"{source}/tip_messages.parquet").drop_duplicates(["topic_partition", "msg_offset"])
    accepted = tip_stream.ingest_tip_stream(spark, source).count()
    rejected = tip_stream.tip_stream_rejects(spark, source).count()
    assert accepted + rejected == int(raw.value.notna().sum())


def test_ingest_restart_adds_nothing(spark, source, tmp_path):
    out = str(tmp_path / "run")
    first = tip_stream.ingest_tip_stream(spark, source, out).count()
    assert tip_stream.ingest_tip_stream(spark, source, out).count() == first


def test_latest_per_user(spark, source):
    a = batch_accepted(spark, source).toPandas().sort_values(["ts", "topic_partition", "msg_offset"])
    want = a.drop_duplicates("user_id", keep="last")
    got = tip_stream.tip_stream_latest_per_user(spark, source).toPandas()
    assert dict(zip(got.user_id, got.msg_offset)) == dict(zip(want.user_id, want.msg_offset))


def test_daily_counts(spark, source):
    a = batch_accepted(spark, source).toPandas()
    a["day"] = a.ts.dt.date
    want = a.groupby(["business_id", "day"], dropna=False).agg(tips=("ts", "size"), likes=("likes", "sum"))
    got = tip_stream.stream_daily_tips_per_business(spark, source).toPandas()
    got_map = {(b, d): (t, l) for b, d, t, l in got.itertuples(index=False)}
    want_map = {(None if pd.isna(b) else b, d): (t, l) for (b, d), (t, l) in want.iterrows()}
    assert got_map == want_map


def test_out_of_order_matches_brute_force(spark, source):
    m = pd.read_parquet(f"{source}/tip_messages.parquet").drop_duplicates(["topic_partition", "msg_offset"])
    want = 0
    for _, g in m.sort_values(["topic_partition", "msg_offset"]).groupby("topic_partition"):
        want += int((g.ts < g.ts.cummax().shift(1)).sum())
    got = sum(r.out_of_order for r in messages.stream_partition_stats(spark, source).collect())
    assert got == want


def test_business_stream_equals_batch_merge(spark, source):
    got = business_stream.business_lines_stream_upsert(spark, source)
    want = lines.merge_business_lines(spark, source)
    assert bag(spark_rows(got)) == bag(spark_rows(want.select(*got.columns)))


def test_daily_trending_and_late_tips(spark, source):
    a = batch_accepted(spark, source).toPandas()
    a["day"] = a.ts.dt.tz_localize(None).dt.date if a.ts.dt.tz is None else a.ts.dt.tz_convert("UTC").dt.date
    counts = a[a.business_id.notna()].groupby(["day", "business_id"]).size().reset_index(name="tips")
    counts = counts.sort_values(["day", "tips", "business_id"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("day").cumcount() + 1
    want = {(r.day, r.rank): (r.business_id, r.tips) for r in counts[counts["rank"] <= 5].itertuples()}
    got = {(r.day, r.rank): (r.business_id, r.tips) for r in messages.daily_trending_businesses(spark, source).collect()}
    assert got == want
    dated = pd.to_datetime(a.date.where(a.date.str.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", na=False)),
                           format="%Y-%m-%d", errors="coerce")
    late = (pd.to_datetime(a.day) - dated).dt.days
    want_late = {(p, o) for p, o, d in zip(a.topic_partition, a.msg_offset, late) if pd.notna(d) and d > 1}
    got_late = {(r.topic_partition, r.msg_offset) for r in messages.stream_late_tips(spark, source).collect()}
    assert got_late == want_late


def _reject_constant(name):
    raise ValueError(name)


def message_reason(value):
    import json

    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for f in ("user_id", "business_id", "text", "date", "type"):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return "wrong_type"
    likes = obj.get("likes")
    if likes is not None and (isinstance(likes, bool) or not isinstance(likes, int)):
        return "wrong_type"
    if not obj.get("user_id"):
        return "missing_user_id"
    return None


def test_dead_letter_reasons_match_strict_parser(spark, source):
    raw = pd.read_parquet(f"{source}/tip_messages.parquet").drop_duplicates(["topic_partition", "msg_offset"])
    want = {(p, o): message_reason(v) for p, o, v in zip(raw.topic_partition, raw.msg_offset, raw.value)
            if v is not None}
    got = {(r.topic_partition, r.msg_offset): r.reason for r in tip_stream.tip_stream_rejects(spark, source).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}
    accepted = {(r.topic_partition, r.msg_offset) for r in tip_stream.ingest_tip_stream(spark, source).collect()}
    assert accepted == {k for k, v in want.items() if v is None}


def test_keyed_stream_restart_keeps_one_row_per_user(spark, source, tmp_path):
    out = str(tmp_path / "run")
    first = tip_stream.tip_stream_latest_per_user(spark, source, out).collect()
    again = tip_stream.tip_stream_latest_per_user(spark, source, out).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len({r.user_id for r in first})


def test_messages_landing_in_two_runs_all_count_once(spark, small_dir, tmp_path):
    """The second run brings messages far older than the first one's newest, and reads some again."""
    landed = tmp_path / "landing"
    landed.mkdir()
    (landed / "business_feed.parquet").symlink_to(f"{small_dir}/business_feed.parquet")
    table = pq.read_table(f"{small_dir}/tip_messages.parquet")
    partition = table["topic_partition"].to_numpy()
    jobs = {"ingest": tip_stream.ingest_tip_stream, "rejects": tip_stream.tip_stream_rejects,
            "daily": tip_stream.stream_daily_tips_per_business, "alerts": tip_stream.stream_keyword_alerts}
    for number, part in enumerate((partition < 6, partition >= 5)):
        pq.write_table(table.filter(part), landed / f"tip_messages.parquet.{number}.parquet")
        twice = {name: job(spark, str(landed), str(tmp_path / name)) for name, job in jobs.items()}
    for name, job in jobs.items():
        once = job(spark, small_dir)
        assert bag(spark_rows(twice[name].select(once.columns))) == bag(spark_rows(once)), name
    assert twice["ingest"].count() > 0


def test_line_files_landed_together_are_one_batch(spark, tmp_path):
    """Three files with lines made up for the test: the fixed costs of a batch are paid once, and the last line wins."""
    landed, out = tmp_path / "landing", tmp_path / "run"
    spark.createDataFrame([], FEEDS["business_feed"]).write.parquet(str(landed / "business_feed.parquet"))
    for number in range(3):
        row = (json.dumps({"business_id": "b", "name": f"name {number}"}), f"file-{number}", 1)
        line = spark.createDataFrame([row], "line string, src_file string, src_line long")
        line.coalesce(1).write.mode("append").parquet(str(landed / "business_lines.parquet"))
    got = business_stream.business_lines_stream_upsert(spark, str(landed), str(out)).collect()
    assert [(row.business_id, row.name, row.src_file) for row in got] == [("b", "name 2", "file-2")]
    assert len(list((out / "business_records" / "rows").glob("batch=*"))) == 1
