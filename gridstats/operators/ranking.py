"""Rankings of monthly means: top and bottom months, full rankings, result sets.

These operators run on a monthly aggregate, whose size is bounded by the
number of months in the fixed time span (times the number of series when
ranking per country), never on raw readings. Single-series rankings use an
unpartitioned window or ``orderBy().limit()``, which Spark plans as one
small task (``TakeOrderedAndProject`` for the top-k form). Per-series
rankings partition the window by the series keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Measures a monthly table can be ranked by.
RANK_MEASURES = ("carbon_intensity", "cfe")

#: Names of the five monthly result tables, in their published order.
RESULT_NAMES = (
    "by_date",
    "by_carbon_intensity_top",
    "by_carbon_intensity_bottom",
    "by_cfe_top",
    "by_cfe_bottom",
)


def _order(measure: str, descending: bool) -> list[Column]:
    m = F.col(measure)
    return [m.desc() if descending else m.asc(), F.col("date").asc()]


def top_k(monthly: DataFrame, measure: str, k: int = 5, descending: bool = True) -> DataFrame:
    """The ``k`` months with the highest (or, with ``descending=False``, lowest) ``measure``.

    Months whose measure is NULL are left out; NaN counts as greater than any
    number; ties go to the earlier month.
    ``position`` runs from 1 in ranking order.
    """
    if measure not in RANK_MEASURES:
        raise ValueError(f"unknown measure {measure!r}")
    ranked = monthly.where(F.col(measure).isNotNull())
    w = Window.orderBy(*_order(measure, descending))
    return (
        ranked.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("position", "date", "carbon_intensity", "cfe")
    )


def bottom_k(monthly: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """The ``k`` months with the lowest ``measure``, listed ascending."""
    return top_k(monthly, measure, k, descending=False)


def rank_periods(monthly: DataFrame, measure: str) -> DataFrame:
    """Every month ranked by ``measure`` descending, ties by earlier month, from 1."""
    if measure not in RANK_MEASURES:
        raise ValueError(f"unknown measure {measure!r}")
    ranked = monthly.where(F.col(measure).isNotNull())
    w = Window.orderBy(*_order(measure, True))
    return ranked.select(
        F.lit(measure).alias("measure"),
        F.row_number().over(w).cast("int").alias("position"),
        "date",
        "carbon_intensity",
        "cfe",
    )


def rank_position_filter(monthly: DataFrame, k: int = 5, measures=RANK_MEASURES) -> DataFrame:
    """The first and last ``k`` positions of each full descending ranking.

    Last rows keep their descending position; a month can be listed under
    both ends when fewer than ``2k`` months are ranked.
    """
    parts = []
    for measure in measures:
        ranked = rank_periods(monthly, measure)
        n = F.count(F.lit(1)).over(Window.partitionBy("measure"))
        with_n = ranked.withColumn("n", n)
        ends = F.filter(
            F.array(
                F.when(F.col("position") <= k, F.lit("first")),
                F.when(F.col("position") > F.col("n") - k, F.lit("last")),
            ),
            lambda e: e.isNotNull(),
        )
        parts.append(
            with_n.select("measure", F.explode(ends).alias("end"), "position", "date", "carbon_intensity", "cfe")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_by_series(monthly: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Top and bottom ``k`` months of both measures within each series of ``keys``.

    The four rankings are stacked into one frame and ranked with a single
    window partitioned by (keys, measure, end); ``row_number() <= k`` lets
    Spark apply the limit per task before the shuffle.
    """
    stacked = monthly.select(
        *keys,
        "date",
        "carbon_intensity",
        "cfe",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.lit(end).alias("end"),
                        (~F.isnan(m) if end == "top" else F.isnan(m)).alias("late"),
                        (-F.col(m) if end == "top" else F.col(m)).alias("sort_value"),
                    )
                    for m in RANK_MEASURES
                    for end in ("top", "bottom")
                ]
            )
        ).alias("r"),
    ).select(*keys, "date", "carbon_intensity", "cfe", "r.measure", "r.end", "r.late", "r.sort_value")
    valid = stacked.where(F.col("sort_value").isNotNull())
    w = Window.partitionBy(*keys, "measure", "end").orderBy("late", "sort_value", "date")
    return (
        valid.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select(*keys, "measure", "end", "position", "date", "carbon_intensity", "cfe")
    )


def by_date(monthly: DataFrame) -> DataFrame:
    """All months in date order with their position."""
    w = Window.orderBy("date")
    return monthly.select(F.row_number().over(w).cast("int").alias("position"), "date", "carbon_intensity", "cfe")


def result_tables(monthly: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The five monthly result tables, keyed by their published names."""
    return {
        "by_date": by_date(monthly),
        "by_carbon_intensity_top": top_k(monthly, "carbon_intensity", k),
        "by_carbon_intensity_bottom": bottom_k(monthly, "carbon_intensity", k),
        "by_cfe_top": top_k(monthly, "cfe", k),
        "by_cfe_bottom": bottom_k(monthly, "cfe", k),
    }


def union_result_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack result tables into one frame tagged by ``result``."""
    out = None
    for name in RESULT_NAMES:
        part = tables[name].select(F.lit(name).alias("result"), "position", "date", "carbon_intensity", "cfe")
        out = part if out is None else out.unionByName(part)
    return out
