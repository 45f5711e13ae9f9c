"""Shared fixtures: one local Spark session, test-data folders and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="courtbase-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("courtbase-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "spark-warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (5, v)
    if isinstance(v, (int, float, Decimal)):
        v = float(v)
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    return (4, v)


def normalised_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, columns, tol=1e-6):
    """Multiset equality of two row lists, numbers within ``tol``."""
    a, e = normalised_rows(actual), normalised_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if x[0] == 1 and y[0] == 1:
                assert abs(x[1] - y[1]) <= tol * max(1.0, abs(y[1])), f"{c}: {ra} != {re_}"
            else:
                assert x == y, f"{c}: {ra} != {re_}"
