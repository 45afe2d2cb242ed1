"""The live feed monitor against plain loops, on messages made up for the tests."""

import datetime as dt
import random

import pytest

from gridstats.schema import LIVE_READINGS
from gridstats.streaming import feed

START = dt.datetime(2024, 9, 1)
HOUR = dt.timedelta(hours=1)


def made_up_messages():
    """Deliveries once an hour, with silent zones, late and repeated readings and missing values."""
    rng, rows = random.Random(11), []
    for hour in range(1, 400):
        for zone in ("IT-1", "SE-1", "SE-2", "DE-9"):
            silent = (zone == "IT-1" and 50 <= hour < 62 + 3) or (zone == "SE-1" and 100 <= hour < 111) or (zone == "SE-2" and hour > 380) or (zone == "DE-9" and hour > 387)
            if silent or rng.random() < 0.05:
                continue
            for ts in {hour - 1, *(rng.randrange(hour) for _ in range(rng.choice([0, 0, 0, 2])))}:
                rows.append([START + hour * HOUR, START + ts * HOUR, "X", zone, rng.choice([None, rng.random()]), rng.random()])
    numbers = rng.sample(range(10**6), len(rows))
    return [(n, *row) for n, row in zip(numbers, rows)]


def by_loops(rows, limit):
    found = set()
    last = max(r[1] for r in rows)
    for zone in {r[4] for r in rows}:
        mine = sorted((r for r in rows if r[4] == zone), key=lambda r: (r[1], r[0]))
        times = sorted({r[1] for r in mine})
        for at, until in zip(times, [*times[1:], None]):
            if (until or last) - at > limit * HOUR:
                sent = [r for r in mine if r[1] <= at]
                ts = max(r[2] for r in sent)
                reading = [r for r in sent if r[2] == ts][-1]
                found.add((zone, at, until, ts, *reading[5:]))
    return found


@pytest.mark.parametrize("batches", [1, 5])
def test_silences_and_current_readings(spark, tmp_out, batches):
    rows = sorted(made_up_messages(), key=lambda r: r[1])
    cuts = [len(rows) * i // batches for i in range(batches + 1)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        # A delivery may be cut in two; each run resumes where the last one stopped.
        part = rows[a:b]
        random.Random(i).shuffle(part)
        spark.createDataFrame(part, LIVE_READINGS).coalesce(1).write.parquet(f"{tmp_out}/landing/{i:03}")
        if i % 2 == 0:
            got = feed.run_feed_monitor(spark, f"{tmp_out}/landing", f"{tmp_out}/out", files_per_batch=None if i else 1)
            assert {tuple(r) for r in got.collect()} == by_loops(rows[:b], 12)
    assert len(by_loops(rows, 12)) >= 2 and got.where("silent_until is null").count() == 1
    best = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        best[r[4], r[2]] = r
    assert {tuple(r) for r in feed.current_readings(spark, f"{tmp_out}/out").collect()} == set(best.values())
    assert spark.conf.get(feed.STATE_STORE, None) != feed.ROCKSDB
