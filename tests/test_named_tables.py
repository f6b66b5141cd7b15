"""Named tables: read by name in other sessions, changed in parts, unharmed by a stop. All rows here are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.named_tables import NamedTables
from listing_analytics.plans import refresh, reports
from listing_analytics.streaming import tip_stream
from helpers import bag


def people(spark, *rows):
    return spark.createDataFrame(rows, "id string, v int")


@pytest.fixture
def named(spark, tmp_path):
    out = NamedTables(spark, str(tmp_path / "tables"), "people_db", {"person": "id"}, buckets=4)
    out.replace(person=people(spark, *[(f"p{i}", i) for i in range(40)]))
    return out


def values(frame):
    return dict(map(tuple, frame.collect()))


def test_another_session_reads_by_name(spark, named):
    assert spark.newSession().table("people_db.person").count() == 40
    with pytest.raises(tables.TableMissingError, match="people_db.nobody"):
        named.read("nobody")


def test_upsert_writes_only_the_part_it_touches(spark, named):
    before = {part[:2]: part.path for part in named._parts()}
    named.upsert(person=people(spark, ("p7", 700)))
    after = {part[:2]: part.path for part in named._parts()}
    assert sum(before[key] != after[key] for key in after) == 1
    assert values(named.read("person")) == {f"p{i}": 700 if i == 7 else i for i in range(40)}


def test_a_stopped_change_changes_nothing(spark, named, monkeypatch):
    new = people(spark, ("p1", -1), ("new", 5))
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "commit_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            named.upsert(person=new)
    assert values(named.read("person")) == {f"p{i}": i for i in range(40)}
    for _ in range(2):
        named.upsert(person=new)
        assert values(named.read("person")) == {f"p{i}": -1 if i == 1 else i for i in range(40)} | {"new": 5}


def test_names_come_back_in_a_new_catalog(spark, named):
    spark.sql("DROP DATABASE people_db CASCADE")
    again = NamedTables(spark, named.root, "people_db", {"person": "id"}, buckets=9)
    assert (again.buckets, again.read("person").count()) == (4, 40)


def test_empty_tables_and_loads_without_a_key(spark, named):
    named.replace(person=named.read("person").limit(0))
    assert named.read("person").columns == ["id", "v"]
    assert named.read("person").count() == 0
    named.put("monday", visit=people(spark, ("a", 1), ("a", 1)))
    named.put("tuesday", visit=people(spark, ("b", 2)))
    named.put("monday", visit=people(spark, ("a", 3)))
    assert bag(map(tuple, named.read("visit").collect())) == [("a", 3), ("b", 2)]


@pytest.fixture
def listing(spark, small_dir, tmp_path):
    out = refresh.open_tables(spark, str(tmp_path / "listing"), buckets=4)
    refresh.load_feeds(out, small_dir)
    refresh.load_latest_tips(out, small_dir)
    return out


def test_reports_join_without_a_shuffle(spark, listing):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = reports.with_categories(reports.high_rated(listing.read("business")), listing.read("business_categories"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_reports_run_alone_on_stored_tables(spark, listing, small_dir):
    for name, (make, columns) in {
            "tips_with_keyword": (reports.tips_with_keyword_top10, ["business_id", "text"]),
            "high_rated_business_categories": (reports.high_rated_business_categories_top10, ["business_id", "name", "cat"])}.items():
        assert bag(map(tuple, refresh.stored_report(spark, name).select(columns).collect())) == bag(map(tuple, make(spark, small_dir).select(columns).collect()))


def written(folder, **files):
    for name, lines in files.items():
        path = folder / "da y+1" / f"{name}.json"
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("".join((line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines))
    return str(folder)


def test_tip_files_replace_rows_of_their_users(spark, listing, tmp_path):
    before = {row.user_id: row for row in listing.read("tip_by_user").collect()}
    known = next(iter(before))
    tip = lambda user, text, **more: {"user_id": user, "text": text, "business_id": "b", "likes": None, "date": "2016-01-01", "type": "tip", **more}
    drop = written(tmp_path / "drop", b=[tip(known, "first"), "", tip("new one", "café"), "{broken", tip("", "nobody")], a=[tip(known, "earlier file", likes=3)])
    for _ in range(2):
        refresh.upsert_tip_files(listing, drop)
        got = {row.user_id: row for row in listing.read("tip_by_user").collect()}
        assert got.keys() == before.keys() | {"new one"}
        assert tuple(got[known]) == (known, "first", "b", 0, "2016-01-01", "tip", "da y+1/b.json", 1)
        assert (got["new one"].text, got["new one"].src_line) == ("café", 3)
        assert all(got[user] == before[user] for user in before if user != known)
        assert bag(map(tuple, listing.read("tip_rejects").filter("src_file like 'da y%'").select("src_line", "reason").collect())) == [(4, "malformed"), (5, "missing_user_id")]
    version = tables.current_dir(spark, listing.root)
    refresh.upsert_tip_files(listing, drop)
    assert tables.current_dir(spark, listing.root) == version


def test_business_files_change_both_tables(spark, listing, tmp_path):
    known = listing.read("business").first().business_id
    drop = written(tmp_path / "drop", a=[{"business_id": known, "name": "Changed", "stars": 5, "categories": ["Tea"], "hours": {}}, {"business_id": "fresh", "name": "Fresh"}])
    n = listing.read("business").count()
    refresh.upsert_business_files(listing, drop)
    both = listing.read("business").join(listing.read("business_categories"), "business_id").select("business_id", "name", "stars", "cat")
    assert both.count() == n + 1
    assert bag(map(tuple, both.filter(F.col("business_id").isin(known, "fresh")).collect())) == bag([(known, "Changed", 5.0, ["Tea"]), ("fresh", "Fresh", 0.0, [])])


def test_messages_are_parsed_once_for_tips_and_rejects(spark, listing, monkeypatch):
    # Made-up messages: two tips, one of them sent twice, an empty one, one without an author, broken JSON and an empty text.
    sent = [(0, 1, '{"user_id": "u1", "text": "fine", "business_id": "b1"}'), (0, 1, '{"user_id": "u1", "text": "fine", "business_id": "b1"}'),
            (1, 1, '{"user_id": "u1", "text": null, "likes": 3}'), (1, 2, None), (1, 3, '{"text": "no author"}'), (1, 4, '{"user_id": '), (1, 5, "")]
    messages = spark.createDataFrame([(*row, None) for row in sent], "topic_partition int, msg_offset long, value string, ts timestamp")
    parsed, parse = [], tip_stream.parse_records
    monkeypatch.setattr(tip_stream, "parse_records", lambda *args: parsed.append(args) or parse(*args))
    for _ in range(2):  # The same load again replaces its rows.
        parsed.clear()
        refresh.add_messages(listing, messages, "monday")
        assert len(parsed) == 1
    place = "src_file like 'messages/%'"
    assert bag(map(tuple, listing.read("tip").filter(place).select("src_file", "src_line", "user_id", "text", "business_id", "likes").collect())) == [
        ("messages/0", 1, "u1", "fine", "b1", 0), ("messages/1", 1, "u1", None, None, 3)]
    assert bag(map(tuple, listing.read("tip_rejects").filter(place).select("src_line", "content", "reason").collect())) == [
        (3, '{"text": "no author"}', "missing_user_id"), (4, '{"user_id": ', "malformed"), (5, "", "malformed")]
