"""Tables that any later session reads by name, and that change a few parts at a time.

A set of tables has one root folder and one database of the Spark catalog. The
rows of a keyed table are dealt to parts by a hash of the key; a table without
a key has one part for each load. A change writes only the parts that it
touches to a new version folder, with a list of where all parts of all tables
now lie. The version's marker then makes it current for all tables at once, so
a change that stops part way changes nothing, and running it again completes it.

Each name is a view of a catalog table whose partitions point to those parts.
Keyed tables are bucketed by their key, so joins on it need no shuffle. A
catalog that ends with its application gets the names back when the tables are
opened again.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import tables

PART = "part"
#: So many versions of a name stay in the catalog, for readers who began before a change.
KEPT_VERSIONS = 10


class Part(NamedTuple):
    """Where one part of a table lies, and the table's columns as SQL."""

    table: str
    part: str
    path: str
    columns: str


PART_SCHEMA = "table string, part string, path string, columns string"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTables:
    """The tables under ``root``, named in ``database``.

    ``keys`` has the key column of each keyed table. ``buckets`` is the number of
    parts of a keyed table; it stays as it was when the first one was written,
    so choose it for the size that the tables will reach. One job at a time may change the tables.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, keys: Mapping[str, str], buckets: int = 32):
        self.spark, self.root, self.database, self.keys = spark, root.rstrip("/"), database, dict(keys)
        first = posixpath.join(self.root, "buckets")
        if tables.table_exists(spark, first):
            buckets = spark.read.schema("buckets int").json(first).first()[0]
        else:
            spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("overwrite").json(first)
        self.buckets = buckets
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._publish()

    # ----------------------------------------------------------------- reading

    def read(self, name: str) -> DataFrame:
        """The table by its name; an error says so if it was never loaded."""
        return read_by_name(self.spark, self.database, name)

    def names(self) -> list[str]:
        return sorted({part.table for part in self._parts()})

    def _parts(self) -> list[Part]:
        version = tables.current_dir(self.spark, self.root)
        if version == self.root:
            return []
        return [Part(*row) for row in self.spark.read.schema(PART_SCHEMA).json(f"{version}/parts").collect()]

    # ---------------------------------------------------------------- changing

    def replace(self, **new: DataFrame) -> None:
        """Replaces whole keyed tables, all at once."""
        self._commit({name: self._dealt(name, rows) for name, rows in new.items()}, whole=True)

    def put(self, part: str, **new: DataFrame) -> None:
        """Adds a load named ``part`` to tables without a key, or replaces the load of that name."""
        self._commit({name: rows.withColumn(PART, F.lit(part)) for name, rows in new.items()}, whole=False)

    def upsert(self, **new: DataFrame) -> None:
        """Rows of ``new`` replace those with the same key, or are added; only parts that they fall in are written.

        Each frame has one row for each key and is read twice, so it should be stored.
        """
        changed = {}
        for name, rows in new.items():
            rows = self._dealt(name, rows)
            touched = [row[0] for row in rows.select(PART).distinct().collect()]
            if not touched:
                continue
            if name in self.names():
                kept = self.spark.table(self._backing(name)).filter(F.col(PART).isin(touched))
                rows = kept.join(rows.select(self.keys[name]), self.keys[name], "left_anti").unionByName(rows)
            changed[name] = rows
        if changed:
            self._commit(changed, whole=False)

    def _dealt(self, name: str, rows: DataFrame) -> DataFrame:
        # The hash that Spark deals buckets by, so that a part is one bucket.
        return rows.withColumn(PART, F.pmod(F.hash(self.keys[name]), F.lit(self.buckets)).cast("string"))

    def _commit(self, changed: Mapping[str, DataFrame], whole: bool) -> None:
        version = tables.next_version(self.spark, self.root)
        written = [part for name, rows in changed.items() for part in self._write(f"{version}/{name}-{uuid.uuid4().hex[:8]}", name, rows)]
        gone = {part[:2] for part in written}
        kept = [part for part in self._parts() if part[:2] not in gone and not (whole and part.table in changed)]
        (self.spark.createDataFrame(kept + written, PART_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{version}/parts"))
        tables.commit_version(self.spark, version)
        self._publish()

    def _write(self, path: str, name: str, rows: DataFrame) -> list[Part]:
        """Writes the parts of ``rows`` under ``path``, through a catalog table since only these have buckets."""
        staged, key = f"{self.database}.staged_{uuid.uuid4().hex}", self.keys.get(name)
        writer = (rows.repartition(self.buckets, key) if key else rows).write.format("parquet").partitionBy(PART).option("path", path)
        (writer.bucketBy(self.buckets, key).sortBy(key) if key else writer).saveAsTable(staged)
        parts = [row[0].removeprefix(f"{PART}=") for row in self.spark.sql(f"SHOW PARTITIONS {staged}").collect()]
        self.spark.sql(f"DROP TABLE {staged}")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema if field.name != PART)
        # A table without rows still has a name and columns.
        return [Part(name, part, f"{path}/{PART}={part}", columns) for part in parts] or [Part(name, "", "", columns)]

    # ------------------------------------------------------------------ naming

    def _backing(self, name: str) -> str:
        """The catalog table behind the name ``name`` in the current version."""
        version = tables.current_dir(self.spark, self.root)
        return f"{self.database}.{name}_{zlib.crc32(self.root.encode()):08x}_{version.rsplit('/v', 1)[-1]}"

    def _publish(self) -> None:
        """Lets all names show the current version."""
        parts = self._parts()
        for name in {part.table for part in parts}:
            backing = self._backing(name)
            own, key = [part for part in parts if part.table == name], self.keys.get(name)
            if not self.spark.catalog.tableExists(backing):
                buckets = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS" if key else ""
                self.spark.sql(f"CREATE TABLE {backing} ({own[0].columns}, {PART} STRING) USING parquet PARTITIONED BY ({PART}) {buckets} "
                               f"LOCATION {_quoted(f'{self.root}/names')}")
            places = " ".join(f"PARTITION ({PART} = {_quoted(part.part)}) LOCATION {_quoted(part.path)}" for part in own if part.part)
            if places:
                self.spark.sql(f"ALTER TABLE {backing} ADD IF NOT EXISTS {places}")
            shown = ", ".join(f"`{column}`" for column in self.spark.table(backing).columns if column != PART)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {shown} FROM {backing}")
            self._forget(backing)

    def _forget(self, backing: str) -> None:
        """Takes older versions of a name out of the catalog; their files stay."""
        start, current = backing.removeprefix(f"{self.database}.").rsplit("_", 1)
        for row in self.spark.sql(f"SHOW TABLES IN {self.database} LIKE '{start}_*'").collect():
            if int(row.tableName.rsplit("_", 1)[-1]) <= int(current) - KEPT_VERSIONS:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{row.tableName}")


def read_by_name(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table of a database by its name; an error says so if it isn't there."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        raise tables.TableMissingError(f"no table {database}.{name}; load it first, or open the tables where they were stored")
    return spark.table(f"{database}.{name}")
