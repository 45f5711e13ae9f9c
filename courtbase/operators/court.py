"""Regions of the court, and whether the shot feed's zone letters mean what their names say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbase.operators.season import zone_name
from courtbase.sources.live import FIELD_GOAL_ACTIONS

#: The region that each zone's name stands for.
EXPECTED = {
    "restricted_area": "A",
    "paint": "B",
    "mid_range": "CDE",
    "corner_3": "F",
    "above_break_3": "GHI",
    "backcourt": "J",
}


def regions(x: str = "coord_x", y: str = "coord_y") -> dict[str, Column]:
    """Where each region lies, in centimetres from the basket with y up the court; the first that fits counts."""
    x, y = F.col(x), F.col(y)
    squared = x * x + y * y
    return {
        "backcourt": y > 1242.5,
        "restricted_area": squared <= 125**2,
        "paint": (F.abs(x) <= 245) & (y <= 422.5),
        "corner_3": (F.abs(x) > 660) & (y <= 141.5),
        "above_break_3": squared > 675**2,
        "mid_range": F.lit(True),
    }


def zone_geometry(shots: DataFrame) -> DataFrame:
    """Per zone the region most of its field-goal attempts lie in, and the share outside the one its name means."""
    names = list(regions())
    region = F.coalesce(*(F.when(inside, name) for name, inside in regions().items()))
    expected = F.coalesce(*(F.when(F.instr(F.lit(zones), F.col("zone")) > 0, name) for name, zones in EXPECTED.items()))
    taken = shots.where(F.col("action_id").isin(FIELD_GOAL_ACTIONS) & F.col("zone").isNotNull())
    counted = taken.groupBy("zone", region.alias("region")).agg(F.count(F.lit(1)).alias("n"))
    first = F.struct("n", -F.array_position(F.array(*map(F.lit, names)), F.col("region")))
    return (
        counted.withColumn("expected_region", expected)
        .groupBy("zone", "expected_region")
        .agg(
            F.sum("n").alias("attempts"),
            F.max_by("region", first).alias("region"),
            F.max("n").alias("most"),
            F.sum(F.when(F.col("region") != F.col("expected_region"), F.col("n")).otherwise(0)).alias("outside"),
        )
        .select(
            "zone",
            zone_name().alias("zone_name"),
            "attempts",
            "region",
            (F.col("most") / F.col("attempts")).alias("region_share"),
            "expected_region",
            F.when(F.col("expected_region").isNotNull(), F.col("outside") / F.col("attempts")).alias("disagree_share"),
        )
    )
