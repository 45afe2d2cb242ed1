"""Watching a live feed: the current reading of every zone and hour, and zones that fall silent.

The feed's own clock is the time at which messages arrive. Each zone has one
record of state, whatever it has sent so far: when it was last heard from and
its latest hour. A timer reports a silence while it lasts; the message that ends
it completes the report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..functions import epoch_micros, from_epoch_micros
from ..operators.quality import merge_months, merge_result
from ..schema import LIVE_READINGS
from .sinks import landed, read_batches, run_to_completion, write_batch

LIMIT_HOURS = 12
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Times are microseconds since 1970. ``sent`` and ``message_id`` are those of the message that the measures come from.
STATE = "heard long, hour long, sent long, message_id long, carbon_direct double, cfe_pct double"
SILENCE = "zone_id string, silent_from long, silent_until long, last_ts long, carbon_direct double, cfe_pct double"


class SilenceWatch(StatefulProcessor):
    """Reports when a zone isn't heard from for longer than ``limit`` microseconds."""

    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.zone = handle.getValueState("zone", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = self.zone.get() if self.zone.exists() else None
        if state:
            self.handle.deleteTimer(self._due(state[0]))
        for row in sorted(rows, key=lambda r: (r.arrived, r.message_id)):
            if state and row.arrived - state[0] > self.limit:
                yield self._silence(key, state, row.arrived)
            state = _after(state, row)
        self.zone.update(tuple(state))
        self.handle.registerTimer(self._due(state[0]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = self.zone.get()
        if timerValues.getCurrentWatermarkInMs() * 1000 >= state[0] + self.limit:
            yield self._silence(key, state, None)
        else:
            self.handle.registerTimer(self._due(state[0]))

    def _due(self, heard: int) -> int:
        return (heard + self.limit) // 1000 - 1

    def _silence(self, key, state, until: int | None) -> Row:
        return Row(zone_id=key[0], silent_from=state[0], silent_until=until, last_ts=state[1], carbon_direct=state[4], cfe_pct=state[5])


def _after(state, row) -> tuple:
    """A zone's state after one more message. A message replaces an earlier one for the same hour whole."""
    if state and (row.hour, row.arrived, row.message_id) < (state[1], state[2], state[3]):
        return max(state[0], row.arrived), *state[1:]
    return max(state[0], row.arrived) if state else row.arrived, row.hour, row.arrived, row.message_id, row.carbon_direct, row.cfe_pct


@contextmanager
def _rocksdb(spark: SparkSession):
    """Timers need this state store; the session's own choice is put back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def watch_silences(messages: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """A stream of silences, once when the limit has passed and again when they end."""
    times = messages.select(
        "zone_id", "message_id", "carbon_direct", "cfe_pct", epoch_micros("arrived_at").alias("arrived"), epoch_micros("ts").alias("hour"),
        F.timestamp_micros(epoch_micros("arrived_at")).alias("clock"),
    )
    # Messages of one delivery may come in two batches, so those as late as the latest one are never late.
    clocked = times.withWatermark("clock", "1 millisecond")
    return clocked.groupBy("zone_id").transformWithState(SilenceWatch(round(limit_hours * 3_600_000_000)), SILENCE, "Append", "EventTime")


def newest_messages(messages: DataFrame, keys: Sequence[str] = ("zone_id", "ts")) -> DataFrame:
    """One whole message per zone and hour, or per value of ``keys``, which include them: the last that arrived."""
    others = [n for n in LIVE_READINGS.fieldNames() if n not in ("zone_id", "ts", "arrived_at", "message_id")]
    return messages.groupBy(*keys).agg(F.max(F.struct("arrived_at", "message_id", *others)).alias("m")).select(*keys, "m.*")


def current_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that :func:`run_feed_monitor` keeps: the last message for each zone and hour."""
    return merge_result(spark, f"{out_dir}/current", LIVE_READINGS)


def silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences so far; ``silent_until`` is null while one lasts."""
    reports = read_batches(spark, f"{out_dir}/silences").groupBy("zone_id", "silent_from").agg(
        F.max("silent_until").alias("silent_until"), *[F.max(c).alias(c) for c in ("last_ts", "carbon_direct", "cfe_pct")]
    )
    times = [from_epoch_micros(c).alias(c) for c in ("silent_from", "silent_until", "last_ts")]
    return reports.select("zone_id", *times, "carbon_direct", "cfe_pct")


def run_feed_monitor(spark: SparkSession, landing_dir: str, out_dir: str, limit_hours: float = LIMIT_HOURS, files_per_batch: int | None = None) -> DataFrame:
    """Take in all messages that landed since the last run and return the silences.

    Files must land in order of arrival. How they are cut into batches, and
    stops between or within them, make no difference to either table.
    """
    messages = landed(spark, LIVE_READINGS, landing_dir, files_per_batch)
    merge = lambda batch, _: merge_months(batch.sparkSession, batch, f"{out_dir}/current", LIVE_READINGS, newest_messages)
    run_to_completion(messages.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint_current")
    report = watch_silences(messages, limit_hours).writeStream.outputMode("append")
    with _rocksdb(spark):
        run_to_completion(report.foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/silences", batch_id)), f"{out_dir}/_checkpoint_silences")
    return silences(spark, out_dir)
