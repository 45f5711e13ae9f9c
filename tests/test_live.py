"""Dropping copies of wide rows."""

from __future__ import annotations

import pytest

from courtbase.sources import live
from tests.conftest import normalised_rows


@pytest.mark.parametrize("bits", [1, 8, live.FILTER_BITS])
def test_each_row_stays_once_however_many_share_a_bit(spark, monkeypatch, bits):
    """Made-up rows; the two with a NULL have the same hash but differ."""
    monkeypatch.setattr(live, "FILTER_BITS", bits)
    different = [(i, f"play {i}", None) for i in range(50)] + [(7, "a", None), (7, None, "a"), (None, None, None)]
    rows = spark.createDataFrame(different + different[40:] * 3, "number int, info string, comment string")
    assert normalised_rows(live.distinct_rows(rows).collect()) == normalised_rows(different)
