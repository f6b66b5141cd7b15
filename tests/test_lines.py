"""Business line validation and merge against Python's strict JSON parser."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from listing_analytics import tables
from listing_analytics.plans import lines, loads, reports

STRINGS = ("full_address", "city", "name", "state", "type")
NUMBERS = ("stars", "latitude", "longitude")


def _reject_constant(name):
    raise ValueError(name)


def classify(text):
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for f in STRINGS + ("business_id",):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return "wrong_type", None
    rc = obj.get("review_count")
    if rc is not None and (isinstance(rc, bool) or not isinstance(rc, int)):
        return "wrong_type", None
    for f in NUMBERS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "wrong_type", None
    cats = obj.get("categories")
    if cats is not None and not (isinstance(cats, list) and all(c is None or isinstance(c, str) for c in cats)):
        return "wrong_type", None
    if not obj.get("business_id"):
        return "missing_id", None
    return None, obj


def expected(source):
    df = pd.read_parquet(f"{source}/business_lines.parquet").drop_duplicates(["src_file", "src_line"])
    out = {}
    for f, n, text in df.itertuples(index=False):
        if text.strip():
            out[(f, n)] = classify(text)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_and_rejected_lines(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    want = expected(source)
    got_rejects = {(r.src_file, r.src_line): r.reason for r in lines.business_lines_rejects(spark, source).collect()}
    assert got_rejects == {k: v[0] for k, v in want.items() if v[0]}
    got = {(r.src_file, r.src_line): r.asDict() for r in lines.load_business_lines(spark, source).collect()}
    accepted = {k: v[1] for k, v in want.items() if v[0] is None}
    assert set(got) == set(accepted)
    for k, obj in accepted.items():
        row = got[k]
        for f in lines.BUSINESS_FIELDS:
            value = obj.get(f)
            if f in NUMBERS and value is not None:
                value = float(value)
            assert row[f] == value, (k, f)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_is_latest_line_per_business(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    feed = pd.read_parquet(f"{source}/business_feed.parquet")
    feed = feed[feed.business_id.notna() & (feed.business_id != "")].sort_values(["src_file", "src_line"])
    base = {r.business_id: (r.src_file, r.src_line, r.name) for r in feed.itertuples()}
    for (f, n), (reason, obj) in sorted(expected(source).items()):
        if reason is None:
            base[obj["business_id"]] = (f, n, obj.get("name"))
    got = lines.merge_business_lines(spark, source)
    assert {r.business_id: (r.src_file, r.src_line, r.name) for r in got.collect()} == base


def test_merging_twice_changes_nothing(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    target = str(tmp_path / "tables")
    first = sorted(map(str, lines.merge_business_lines(spark, source, target).collect()))
    second = sorted(map(str, lines.merge_business_lines(spark, source, target).collect()))
    assert first == second


def drop(spark, small_dir, folder, rows):
    """A landing folder with the small feeds and a drop of business lines made up for the test."""
    folder.mkdir()
    for feed in ("business_feed", "tip_feed"):
        (folder / f"{feed}.parquet").symlink_to(f"{small_dir}/{feed}.parquet")
    spark.createDataFrame(rows, "src_file string, src_line long, line string").write.parquet(str(folder / "business_lines.parquet"))
    return str(folder)


def test_stopped_merge_changes_nothing_and_the_next_one_counts(spark, small_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "tables")
    before = loads.load_businesses(spark, small_dir, target).count()
    first = drop(spark, small_dir, tmp_path / "a", [("x", 1, '{"business_id": "new one", "name": "A"}')])
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "commit_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            lines.merge_business_lines(spark, first, target)
    assert loads.loaded_businesses(spark, target)[0].count() == before
    other = drop(spark, small_dir, tmp_path / "b", [("x", 1, '{"business_id": "other", "name": "B"}')])
    names = {r.business_id: r.name for r in lines.merge_business_lines(spark, other, target).collect()}
    assert len(names) == before + 1 and names["other"] == "B" and "new one" not in names


def test_reports_see_a_drop_whose_file_name_sorts_first(spark, small_dir, tmp_path):
    target = str(tmp_path / "tables")
    known = min(r.business_id for r in loads.load_businesses(spark, small_dir, target).collect())
    line = json.dumps({"business_id": known, "name": "Renamed", "stars": 5, "categories": ["Made up"]})
    lines.merge_business_lines(spark, drop(spark, small_dir, tmp_path / "a", [("", 0, line)]), target)
    business, categories = loads.loaded_businesses(spark, target)
    assert business.filter(business.business_id == known).first().name == "Renamed"
    assert categories.filter(categories.business_id == known).first().cat == ["Made up"]
    # Ten made-up names cannot hide it: the report lists the first ten by id, and this id is the least.
    assert "Renamed" in str(reports.tip_report_batch(spark, small_dir, target).collect())


def test_repeated_names_in_other_fields_are_accepted(spark):
    made_up = [("f", 1, '{"business_id": "b", "hours": {"Mo": 1, "Mo": 2}}'), ("f", 2, "[1]"), ("f", 3, '{"business_id": "b"} {}')]
    df = spark.createDataFrame(made_up, "src_file string, src_line long, line string")
    assert [r.src_line for r in lines.accepted_lines(df).collect()] == [1]
    assert {r.src_line: r.reason for r in lines.rejected_lines(df).collect()} == {2: "malformed", 3: "malformed"}


def test_inferred_schema_survives_other_lines(spark, tmp_path):
    made_up = [("f", 1, '{"VOID": 1, "a": null, "b": {"VARIANT": 1.5}}'), ("f", 2, "[1]"), ("f", 3, "7"), ("f", 4, "{")]
    spark.createDataFrame(made_up, "src_file string, src_line long, line string").write.parquet(str(tmp_path / "business_lines.parquet"))
    got = {r.src_line: r for r in lines.business_lines_inferred_schema(spark, str(tmp_path)).collect()}
    assert len(got) == 4 and got[1]["VOID"] == 1 and got[1]["b"]["VARIANT"] == 1.5 and got[2]["VOID"] is None
