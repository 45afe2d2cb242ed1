"""Forecast a zone's hourly carbon intensity by its trend and its yearly and daily cycles.

The curve of a zone is a least-squares fit. All it needs from the readings are
sums, so any number of them reduces to one small row per zone and hour of day
before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions import epoch_micros

DAY_MICROS = 86_400_000_000
#: Sine and cosine pairs for each cycle.
YEAR_WAVES = 2
DAY_WAVES = 2
TERMS = 2 + 2 * (YEAR_WAVES + DAY_WAVES)
#: Pulls everything but the level towards 0, which steadies zones with few readings.
PENALTY = np.diag([1e-6] + [1.0] * (TERMS - 1))


def _terms(ts: str, cutoff: str) -> list[Column]:
    """What the curve adds up, for one time: a constant, the years since the cutoff, and the waves."""
    days = (epoch_micros(ts) - epoch_micros(F.lit(cutoff).cast("timestamp_ntz"))) / DAY_MICROS
    cycles = [days / 365.25 * k for k in range(1, YEAR_WAVES + 1)] + [days * k for k in range(1, DAY_WAVES + 1)]
    return [F.lit(1.0), days / 365.25, *[wave(2 * pi * c) for c in cycles for wave in (F.sin, F.cos)]]


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


@F.arrow_udf(ArrayType(DoubleType()))
def _fitted(products: pa.Array, moments: pa.Array) -> pa.Array:
    """Weights of the terms, from the sums of their products with each other and with the value."""
    upper, out = np.triu_indices(TERMS), []
    for known, aims in zip(products.to_pylist(), moments.to_pylist()):
        square = np.zeros((TERMS, TERMS))
        square[upper] = square.T[upper] = known
        weights = np.linalg.solve(square + PENALTY, aims)
        out.append(weights.tolist() if known[0] and np.isfinite(weights).all() else None)
    return pa.array(out, pa.list_(pa.float64()))


def zone_curves(readings: DataFrame, cutoff: str) -> DataFrame:
    """(zone_id, weights, by_hour) from the readings before ``cutoff``: the fitted curve and the mean of each hour of day.

    Weights are NULL for a zone without finite values.
    """
    value = _finite(F.col("carbon_direct"))
    past = readings.where((F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("carbon_direct").isNotNull())
    terms = [f"t{i}" for i in range(TERMS)]
    known = past.select("zone_id", "carbon_direct", F.hour("ts").alias("hour"), value.alias("value"), *[t.alias(n) for t, n in zip(_terms("ts", cutoff), terms)])
    products = [F.when(F.col("value").isNotNull(), F.col(a) * F.col(b)) for a, b in combinations_with_replacement(terms, 2)]
    sums = {f"s{i}": x for i, x in enumerate([*products, *[F.col(t) * F.col("value") for t in terms]])}
    hourly = known.groupBy("zone_id", "hour").agg(F.avg("carbon_direct").alias("mean"), *[F.sum(x).alias(n) for n, x in sums.items()])
    totals = [F.coalesce(F.sum(n), F.lit(0.0)) for n in sums]
    return hourly.groupBy("zone_id").agg(
        F.array(*totals[: len(products)]).alias("products"),
        F.array(*totals[len(products) :]).alias("moments"),
        F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("by_hour"),
    ).select("zone_id", _fitted("products", "moments").alias("weights"), "by_hour")


def carbon_forecast(readings: DataFrame, curves: DataFrame, cutoff: str) -> DataFrame:
    """Forecast, measured value and mean of the hour of day for every measured zone-hour from ``cutoff`` on.

    A zone without a curve of its own gets the average curve of the others,
    or 0 if there is none.
    """
    later = readings.where((F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")) & F.col("carbon_direct").isNotNull())
    actual = later.groupBy("zone_id", "ts").agg(F.avg("carbon_direct").alias("actual"))
    usual = curves.agg(F.array(*[F.avg(F.col("weights")[i]) for i in range(TERMS)]).alias("weights")).scalar()
    terms = _terms("ts", cutoff)
    curve = lambda weights: _finite(reduce(Column.__add__, [weights[i] * t for i, t in enumerate(terms)]))
    return actual.join(curves, "zone_id", "left").withColumn("usual", usual).select(
        "zone_id",
        "ts",
        "actual",
        F.col("by_hour")[F.hour("ts")].alias("naive"),
        F.coalesce(curve(F.col("weights")), curve(F.col("usual")), F.lit(0.0)).alias("predicted"),
    )
