"""Typical days: groups of days whose carbon intensity has the same shape.

A day's profile is its 24 hourly values less their mean. Spark's k-means finds
starting centres from all profiles; further rounds move each centre to the mean
of its days until the groups are stable and none is empty. Only sums per group
leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 24
#: Starts of k-means; the one of least cost is kept.
STARTS = 3
START_ROUNDS = 20
#: The groups are stable once a round lowers the sum of squared distances by less than this share.
LEAST_GAIN = 1e-4
#: Profiles within this squared distance are one, as means of equal values differ in their last digits.
SAME = 1e-9

CENTRES = "cluster int, days long, profile array<double>"


def day_profiles(readings: DataFrame) -> DataFrame:
    """(zone_id, day, profile) of every zone and UTC day with a finite value for each hour.

    Several readings of one hour count by their mean. One aggregate reduces
    them inside each task before the only shuffle.
    """
    value = F.when(F.abs("carbon_direct") < float("inf"), F.col("carbon_direct"))
    hours = [F.avg(F.when(F.hour("ts") == h, value)).alias(f"h{h}") for h in range(HOURS)]
    names = [F.col(f"h{h}") for h in range(HOURS)]
    days = readings.groupBy("zone_id", F.to_date("ts").alias("day")).agg(*hours).dropna(subset=[f"h{h}" for h in range(HOURS)])
    mean = sum(names[1:], names[0]) / HOURS
    return days.withColumn("mean", mean).select("zone_id", "day", F.array(*(h - F.col("mean") for h in names)).alias("profile"))


def _matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, HOURS)


def _nearest(profiles: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre of each profile (ties: the first), and the squared distance to it."""
    apart = np.stack([((profiles - c) ** 2).sum(axis=1) for c in centres], axis=1)
    group = apart.argmin(axis=1)
    return group, apart[np.arange(len(group)), group]


def _groups(profiles: DataFrame, centres: np.ndarray) -> list:
    """Per group that has days: their number, mean, summed squared distance and the day farthest from the centre."""

    def summed(batches):
        for batch in batches:
            days = _matrix(batch["profile"])
            group, apart = _nearest(days, centres)
            rows = []
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                far = own[apart[own].argmax()]
                rows.append({"cluster": g, "days": len(own), "cost": apart[own].sum(), "sums": days[own].sum(axis=0), "apart": apart[far], "far": days[far]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    many = pa.list_(pa.float64())
    schema = pa.schema([("cluster", pa.int32()), ("days", pa.int64()), ("cost", pa.float64()), ("sums", many), ("apart", pa.float64()), ("far", many)])
    parts = profiles.select("profile").mapInArrow(summed, "cluster int, days long, cost double, sums array<double>, apart double, far array<double>")
    mean = F.array(*(F.sum(F.col("sums")[h]) / F.sum("days") for h in range(HOURS)))
    far = F.max(F.struct("apart", "far"))
    return parts.groupBy("cluster").agg(F.sum("days").alias("days"), F.sum("cost").alias("cost"), mean.alias("mean"), far.alias("far")).orderBy("cluster").collect()


def _started(profiles: DataFrame, k: int) -> np.ndarray:
    vectors = profiles.select(array_to_vector("profile").alias("features")).persist()
    try:
        fits = [KMeans(k=k, seed=seed, maxIter=START_ROUNDS).fit(vectors) for seed in range(1, STARTS + 1)]
        return np.array(min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters())
    finally:
        vectors.unpersist()


def typical_profiles(profiles: DataFrame, k: int) -> tuple[np.ndarray, list]:
    """Centres that part the profiles into ``k`` groups, and those groups with their means.

    There are fewer groups only if there are fewer than ``k`` different
    profiles, and none without profiles. ``profiles`` is read many times, so
    it should be a stored table.
    """
    if profiles.isEmpty():
        return np.zeros((0, HOURS)), []
    centres, before = _started(profiles, k) if k > 1 else np.zeros((1, HOURS)), float("inf")
    while True:
        groups = _groups(profiles, centres)
        cost, means = sum(g["cost"] for g in groups), [g["mean"] for g in groups]
        far = max(g["far"] for g in groups)
        if len(groups) < k and far["apart"] > SAME:
            # A group is missing: it starts at the day that its present centre describes worst.
            centres, before = np.array([*means, far["far"]]), float("inf")
        elif len(groups) == len(centres) and cost >= (1 - LEAST_GAIN) * before:
            return centres, groups
        else:
            centres, before = np.array(means), cost


def centre_table(profiles: DataFrame, groups: Sequence) -> DataFrame:
    """The groups' mean profiles with the number of their days, numbered from 1."""
    return profiles.sparkSession.createDataFrame([(i, g["days"], g["mean"]) for i, g in enumerate(groups, 1)], CENTRES)


def assigned(profiles: DataFrame, centres: np.ndarray, means: np.ndarray | None = None) -> DataFrame:
    """(zone_id, day, cluster, distance): the nearest centre of each day, numbered from 1.

    Distances are Euclidean, to the centre itself or to the group's mean if
    ``means`` are given. Later days are assigned by the stored centres alone.
    """
    to = centres if means is None else means

    def grouped(batches):
        for batch in batches:
            days = _matrix(batch["profile"])
            group = _nearest(days, centres)[0]
            apart = np.sqrt(((days - to[group]) ** 2).sum(axis=1))
            yield pa.record_batch([batch["zone_id"], batch["day"], pa.array(group + 1, pa.int32()), pa.array(apart)], ["zone_id", "day", "cluster", "distance"])

    if not len(centres):
        return profiles.select("zone_id", "day", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    return profiles.select("zone_id", "day", "profile").mapInArrow(grouped, "zone_id string, day date, cluster int, distance double")
