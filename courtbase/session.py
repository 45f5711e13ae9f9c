"""Spark session and shared working folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from courtbase.sources import fs


def local_session(cores: int = 8, app: str = "courtbase", **conf: str) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE, UTC, no UI."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set one option of the session for the length of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Tables written to cut lineage, streaming checkpoints and stores of the
    streaming jobs live below it. Only a local-mode session without the setting
    gets a fresh folder of its own; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="courtbase-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(os.path.join(d, "rdd"))
    return d


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared working folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    fs.make_dir(spark, path)
    return path
