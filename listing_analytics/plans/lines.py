"""Raw business JSON lines: typed load, rejects, merge into the business
table, and schema inference.

A line is one ``(src_file, src_line)``; a line landed twice counts once and
empty lines are skipped. Accepted lines are strict JSON objects with a
non-empty string ``business_id`` and correctly typed read fields; every other
non-empty line is quarantined with the first failing reason.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.operators.keyed import distinct_lines, latest_per_key
from listing_analytics.plans import loads
from listing_analytics.schemas import BUSINESS_COLUMNS
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds
from listing_analytics.sources.json_records import parse_records

# The business fields a line is read for, with their JSON kinds.
BUSINESS_FIELDS = {
    "business_id": "string", "full_address": "string", "city": "string",
    "review_count": "integer", "name": "string", "longitude": "number", "state": "string",
    "stars": "number", "latitude": "number", "type": "string", "categories": "string_array",
}
LINE_COLUMNS = list(BUSINESS_FIELDS) + ["src_file", "src_line"]


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-empty lines with their typed fields and reject reason in ``record``."""
    present = distinct_lines(lines).filter(F.length(F.trim(F.col("line"))) > 0)
    return parse_records(present, "line", BUSINESS_FIELDS, "business_id", "missing_id")


def accepted_lines(lines: DataFrame) -> DataFrame:
    good = checked_lines(lines).filter(F.col("record.reason").isNull())
    return good.select("record.*", "src_file", "src_line").select(*LINE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    return checked_lines(lines).filter(F.col("record.reason").isNotNull()).select(
        "src_file", "src_line", "line", "record.reason")


def load_business_lines(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Typed records of the accepted lines; rejects go to a quarantine table."""
    tables_dir = tables_dir or new_run_dir(spark, "business_lines")
    lines = feeds.business_lines(spark, source_dir)
    tables.write_table(rejected_lines(lines), posixpath.join(tables_dir, "business_lines_quarantine"), "overwrite")
    path = posixpath.join(tables_dir, "business_lines_typed")
    tables.write_table(accepted_lines(lines), path, "overwrite")
    return spark.read.parquet(path)


def business_lines_rejects(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Every non-empty line that cannot be loaded, with its reason, written to quarantine."""
    path = posixpath.join(tables_dir or new_run_dir(spark, "business_lines"), "business_lines_quarantine")
    tables.write_table(rejected_lines(feeds.business_lines(spark, source_dir)), path, "overwrite")
    return spark.read.parquet(path)


# -------------------------------------------------------------------- merge

def merged_records(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert: the latest accepted line per business replaces its record or adds one.

    ``current`` has the columns of ``accepted`` and ``from_line``, which says
    whether a record came from a line of the drop that is being merged. Such a
    line wins over any other record; among lines the greater
    ``(src_file, src_line)`` wins. So merging is idempotent, and a drop may be
    merged in parts in any order.
    """
    both = current.unionByName(accepted.withColumn("from_line", F.lit(True)))
    return latest_per_key(both, ["business_id"], ["from_line", "src_file", "src_line"])


def merge_business_lines(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Merge the later drop of business lines into the loaded business and categories tables.

    The tables are loaded from the feed first if ``tables_dir`` lacks them.
    A merge writes both tables into a new version folder and commits them
    together, so a merge that stops part way changes nothing for readers.
    Merging the same lines again gives equal tables.
    """
    tables_dir = tables_dir or new_run_dir(spark, "business_merge")
    if not loads.businesses_loaded(spark, tables_dir):
        loads.load_businesses_job(spark, source_dir, tables_dir, mode="overwrite")
    lines = feeds.business_lines(spark, source_dir)
    tables.write_table(rejected_lines(lines), posixpath.join(tables_dir, "business_lines_quarantine"), "overwrite")
    business, categories = loads.loaded_businesses(spark, tables_dir)
    current = (business.join(categories, "business_id")
               .withColumnsRenamed({"businesstype": "type", "cat": "categories"})
               .select(*LINE_COLUMNS, F.lit(False).alias("from_line")))
    version = tables.next_version(spark, tables_dir)
    staged = posixpath.join(version, "records")
    merged_records(current, accepted_lines(lines)).write.mode("overwrite").parquet(staged)
    records = spark.read.parquet(staged)
    loads.business_rows(records).write.mode("overwrite").parquet(posixpath.join(version, "business"))
    loads.category_rows(records).write.mode("overwrite").parquet(posixpath.join(version, "business_categories"))
    tables.commit_version(spark, version)
    return loads.loaded_businesses(spark, tables_dir)[0].select(*BUSINESS_COLUMNS)


# ---------------------------------------------------------------- inference

def business_lines_inferred_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the lines with a schema inferred from the data, like a schemaless JSON read.

    One aggregation pass merges the per-line VARIANT schemas into a single
    type; conflicting field types widen to STRING, as the JSON reader does.
    Lines that hold no JSON object have no say in the schema and give null fields.
    """
    lines = distinct_lines(feeds.business_lines(spark, source_dir)).filter(F.length(F.trim("line")) > 0)
    parsed = F.try_parse_json("line")
    objects = lines.select(F.when(F.schema_of_variant(parsed).startswith("OBJECT<"), parsed).alias("v"))
    merged = objects.agg(F.schema_of_variant_agg("v").alias("s")).first()["s"]
    if not merged.startswith("OBJECT<"):
        return lines.select("src_file", "src_line")
    record = F.from_json("line", _spark_ddl(merged), {"mode": "PERMISSIVE"})
    return lines.select("src_file", "src_line", record.alias("r")).select("src_file", "src_line", "r.*")


def _spark_ddl(variant_schema: str) -> str:
    """Turn a merged VARIANT schema into a from_json schema string; field names stay as they are."""
    types = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    # A type follows the start, a colon or an opening bracket; a field name is followed by a colon.
    ddl = re.sub(r"(^|: |<)(OBJECT|VARIANT|VOID)(?=[<>,]|$)", lambda m: m[1] + types[m[2]], variant_schema)
    return re.sub(r": DECIMAL\(\d+,\d+\)", ": DOUBLE", ddl)
