"""Materialise the warehouse, validate it, export it, and reload side tables by season.

Tables are Parquet folders under one root, seasonal tables partitioned by
``season_code``. A one-season build replaces exactly that season's partitions
and a rerun (for example after a stop) writes them anew instead of adding rows. Side tables (announced
squads, other-league lines, resolved corrections) live in their own folders
and are never touched by a build.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbase import session
from courtbase.layout import laid_out_by_season
from courtbase.plans.lookups import warehouse_tables
from courtbase.sources import fs
from courtbase.sources.rosters import ANNOUNCED_COLUMNS
from courtbase.warehouse import Warehouse

REPORT_FOLDER = "_quality_report"
SCHEMA_FILE = "_schema.json"
ATTRIBUTION = (
    "Basketball data warehouse export. Source data belongs to its publishers; "
    "this export only reshapes it. Generated by courtbase."
)


#: Bases that a full build writes straight into their tables, with each table's name.
STORED_BASES = {"shots": "shots", "plays": "play_by_play"}
#: Seasons that a task writes side by side; Spark sorts the rows of any further ones.
OPEN_SEASONS = 100


def write_table(df: DataFrame, path: str, seasons: list[str] | None = None, gather: bool = True) -> None:
    """Write one table; seasonal tables partitioned by season. With ``seasons`` only those are replaced, else all.

    A chosen season's partition is written by itself, so a season for which
    the new result has no rows ends up empty instead of keeping its old rows.
    ``gather=False`` suits large tables that come straight from files: each task
    writes one file per season it meets, without a shuffle or a sort.
    """
    if "season_code" in df.columns and seasons is not None:
        for season in seasons:
            rows = laid_out_by_season(df.where(F.col("season_code") == season)).drop("season_code")
            rows.write.mode("overwrite").parquet(os.path.join(path, f"season_code={season}"))
    elif "season_code" in df.columns and not gather:
        with session.setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_SEASONS):
            df.write.mode("overwrite").partitionBy("season_code").parquet(path)
    elif "season_code" in df.columns:
        laid_out_by_season(df).write.mode("overwrite").partitionBy("season_code").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    # A table with no rows leaves no data file to infer its schema from, so the
    # schema is kept beside the data; Spark skips files whose names start with "_".
    fs.write_text(df.sparkSession, os.path.join(path, SCHEMA_FILE), df.schema.json())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_table`, with its stored schema when there is one."""
    text = fs.read_text(spark, os.path.join(path, SCHEMA_FILE))
    reader = spark.read if text is None else spark.read.schema(T.StructType.fromJson(json.loads(text)))
    return reader.parquet(path)


class StoredWarehouse(Warehouse):
    """A built warehouse read back from its Parquet folders, for validation and export."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, os.path.join(self.root, name))

    @property
    def play_keys(self) -> DataFrame:
        return self.plays

    @cached_property
    def games(self) -> DataFrame:
        return self.table("games")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("boxscores_player")

    @cached_property
    def sides(self) -> DataFrame:
        return self.table("boxscores_team")

    @cached_property
    def shots(self) -> DataFrame:
        return self.table("shots")

    @cached_property
    def plays(self) -> DataFrame:
        return self.table("play_by_play")

    @cached_property
    def people(self) -> DataFrame:
        return self.table("players")

    @cached_property
    def game_completeness(self) -> DataFrame:
        return self.table("game_completeness")

    def tables(self) -> dict[str, DataFrame]:
        names = [n for n in fs.child_dirs(self.spark, self.root) if not n.startswith(("_", "."))]
        return {n: self.table(n) for n in names}


def row_counts(tables: dict[str, DataFrame], seasons: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) of each table, restricted to ``seasons`` where seasonal."""
    out = None
    for name, df in tables.items():
        if seasons is not None and "season_code" in df.columns:
            df = df.where(F.col("season_code").isin(seasons))
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def build_warehouse(spark: SparkSession, source_root: str, out: str, season: str | None = None) -> DataFrame:
    """Build base and derived tables for one season or all, validate, and report row counts.

    Every table is derived from all inputs (so cross-season tables such as
    vacated roles see the previous season) but only the chosen season's
    partitions are written. A full build writes shots and plays, by far the
    largest tables, only once and derives the others from what it stored. The
    quality report is written as JSON next to the tables.
    """
    source = Warehouse(spark, source_root)
    seasons = [season] if season is not None else None
    stored_bases = STORED_BASES if seasons is None else {}
    bases = tuple(name for name in Warehouse.BASES if name not in stored_bases)
    wh = source.materialize_bases(session.fresh_dir(spark, "build-bases"), bases)
    for base, name in stored_bases.items():
        path = os.path.join(out, name)
        write_table(getattr(source, base), path, gather=False)
        wh.__dict__[base] = read_table(spark, path)
    tables = warehouse_tables(wh)
    for name, df in tables.items():
        if name not in stored_bases.values():
            write_table(df, os.path.join(out, name), seasons)
    stored = StoredWarehouse(spark, out)
    stored.quality_report().coalesce(1).write.mode("overwrite").json(os.path.join(out, REPORT_FOLDER))
    written = {name: stored.table(name) for name in tables}
    return row_counts(written, seasons)


def read_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.json(os.path.join(root, REPORT_FOLDER))


class ExportBlocked(RuntimeError):
    """Validation failed, so nothing was exported."""


def export_tables(spark: SparkSession, warehouse_root: str, out: str, on_fail: str = "export") -> DataFrame:
    """Export every table as ZSTD Parquet and headed CSV plus an attribution file.

    When the quality report's overall status is FAIL, ``on_fail="block"``
    raises before anything is written and ``"export"`` writes all the same.
    Returns the row counts read back from both formats, with that status.
    """
    stored = StoredWarehouse(spark, warehouse_root)
    if on_fail not in ("export", "block"):
        raise ValueError("on_fail must be 'export' or 'block'")
    status = stored.quality_report().select("overall").first().overall
    if status == "FAIL" and on_fail == "block":
        raise ExportBlocked("quality report is FAIL; fix the data before exporting")
    tables = stored.tables()
    for name, df in tables.items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(out, "parquet", name))
        df.write.mode("overwrite").options(header=True, escape='"').csv(os.path.join(out, "csv", name))
    spark.createDataFrame([(ATTRIBUTION,)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out, "ATTRIBUTION")
    )
    counts = None
    for name in tables:
        p = spark.read.parquet(os.path.join(out, "parquet", name)).agg(F.count(F.lit(1)).alias("rows_parquet"))
        c = (
            spark.read.schema(tables[name].schema).options(header=True, multiLine=True, escape='"').csv(os.path.join(out, "csv", name))
            .agg(F.count(F.lit(1)).alias("rows_csv"))
        )
        row = p.withColumn("table_name", F.lit(name)).join(c.withColumn("table_name", F.lit(name)), "table_name")
        counts = row if counts is None else counts.unionByName(row)
    return counts.select("table_name", "rows_parquet", "rows_csv", F.lit(status).alias("validation"))


def read_side_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored announced-squad table, with the old ``known_to_warehouse`` column migrated."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if "known_to_warehouse" in df.columns:
        if "has_person_code" in df.columns:
            df = df.withColumn("has_person_code", F.coalesce("has_person_code", "known_to_warehouse"))
        else:
            df = df.withColumnRenamed("known_to_warehouse", "has_person_code")
    return df.select(*ANNOUNCED_COLUMNS)


def replace_seasons(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replace the stored rows of every season present in ``rows``; return the full table.

    Empty input changes nothing, and running the same reload twice equals
    running it once.
    """
    if rows.limit(1).count() > 0:
        (
            rows.select(*ANNOUNCED_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season_code")
            .parquet(path)
        )
    if not fs.exists(spark, path):
        return rows.select(*ANNOUNCED_COLUMNS).limit(0)
    return read_side_table(spark, path)
