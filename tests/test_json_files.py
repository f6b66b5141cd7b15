"""JSON Lines files: exact line numbers, rejects, and reports over what was landed. All records are made up."""

from __future__ import annotations

import json

from listing_analytics.plans import loads, reports
from listing_analytics.sources.json_files import land_json_files, numbered_lines

BUSINESSES = [
    {"business_id": "b1", "name": "Alder", "full_address": "1 Oak St\nMesa, AZ", "city": "Mesa", "state": "AZ", "review_count": 12,
     "stars": 4.5, "categories": ["Food", "Cafes", "Food"], "extra": {"ignored": True}},
    {"business_id": "b2", "name": "Birch", "review_count": 40, "stars": 4.0, "categories": ["Bars"]},
    {"business_id": "b3", "name": "Cedar", "review_count": 3, "stars": 5, "categories": []},
    {"business_id": "b4", "name": "Dogwood", "review_count": None, "categories": None},
    {"business_id": "b5", "name": "Elm (old)", "review_count": 1, "stars": 5.0, "categories": ["Old"]},
    {"business_id": "b5", "name": "Elm", "review_count": 9, "stars": 3.5, "categories": ["New"]},
    {"business_id": "b6", "name": "Fir", "review_count": 30, "stars": 4.5},
]
TIPS = [
    {"user_id": "u1", "business_id": "b1", "text": "bad coffee", "likes": 3, "date": "2015-03-01"},
    {"user_id": "u1", "business_id": "b2", "text": "fine now", "likes": 0, "date": "2015-01-02"},
    {"user_id": "u2", "business_id": "b1", "text": "Bad parking", "likes": 2},
    {"user_id": "u3", "business_id": "b3", "text": "earned a badge", "likes": 5},
    {"user_id": "u4", "business_id": "b9", "text": "not bad, très bon", "date": "not-a-date"},
    {"user_id": "u5", "business_id": "b2", "text": None, "likes": 4},
]


def written(path, records):
    path.write_text("\n".join(r if isinstance(r, str) else json.dumps(r, ensure_ascii=False) for r in records) + "\n")
    return str(path)


def test_lines_keep_their_numbers_when_files_are_read_in_blocks(spark, tmp_path):
    want = set()
    for name, n in (("a", 300), ("b", 7), ("c", 90)):
        lines = [f"{name} {i} " + "x" * (i % 40) if i % 5 else "" for i in range(1, n + 1)]
        written(tmp_path / f"{name}.jsonl", lines)
        want |= {(f"{name}.jsonl", i, line) for i, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        rows = numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(want) and {(r.src_file.rsplit("/", 1)[1], r.src_line, r.line) for r in rows} == want


def test_reports_over_landed_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_json_files(spark, written(tmp_path / "business.jsonl", BUSINESSES), landing, "business_feed")
    broken = ['{"user_id":"u7","text":"cut off",', '{"user_id":"u8","text":"x","likes":2.5}', '{"text":"no key"}', "[1]", ""]
    land_json_files(spark, written(tmp_path / "tip.jsonl", TIPS + broken), landing, "tip_feed")
    rejects = spark.read.parquet(f"{landing}/tip_feed_rejects").orderBy("src_line").collect()
    assert [(r.src_line, r.reason) for r in rejects] == [(7, "malformed"), (8, "wrong_type"), (9, "missing_key"), (10, "malformed")]
    assert sorted(r.text for r in reports.tips_with_keyword(spark, landing).collect()) == ["bad coffee", "earned a badge", "not bad, très bon"]
    best = reports.high_rated_business_categories_top10(spark, landing).collect()
    assert {(r.name, tuple(r.cat)) for r in best} == {("Alder", ("Food", "Cafes", "Food")), ("Cedar", ()), ("Fir", ())}


def test_a_later_file_updates_only_its_own_users(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    for n, records in enumerate((TIPS, [{"user_id": "u2", "business_id": "b3", "text": "new"}])):
        land_json_files(spark, written(tmp_path / f"{n}.jsonl", records), str(tmp_path / f"landing{n}"), "tip_feed")
        table = loads.load_tips_latest_per_user(spark, str(tmp_path / f"landing{n}"), tables_dir)
    assert {r.user_id: r.text for r in table.collect()} == {
        "u1": "fine now", "u2": "new", "u3": "earned a badge", "u4": "not bad, très bon", "u5": None}
