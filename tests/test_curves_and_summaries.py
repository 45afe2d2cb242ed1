"""Duration curves and feed accuracy against SQL, and rolling percentiles against sorted values."""

import datetime as dt
import math

import pytest
from compare import assert_same_rows, load_sql

from gridstats.operators import daily_summaries
from gridstats.plans import grid


@pytest.mark.parametrize("name", ["carbon_duration_curve", "live_feed_accuracy"])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, tables):
    assert_same_rows(getattr(grid, name)(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", load_sql("gridstats.operators", name))


def near(values, value, q):
    """Whether the value is one of the sorted values, with a rank near that of the percentile."""
    ranks = [i for i, v in enumerate(values, 1) if v == value]
    wanted, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
    return ranks and ranks[0] - slack <= wanted <= ranks[-1] + slack


def test_any_range_of_many_runs(spark, tmp_out):
    # Made-up runs: 60,000 in three days, more than a sketch holds.
    rows = spark.range(60_000).selectExpr(
        "timestamp_ntz'2025-06-01 00:00:00' + make_interval(0, 0, 0, int(id % 3), 0, 0, id / 1000) ts", "'t_q1' measurement", "'local' mode", "'df' api", "'csv' format", "false cached",
        "false coalesced", "cast(null as string) custom", "double(id * 7919 % 60000) query_duration", "cast(null as double) fs_duration", "cast(null as double) influx_duration",
    )
    held = daily_summaries.store_summaries(rows, f"{tmp_out}/s")
    (two,) = daily_summaries.percentiles_between(held, "2025-06-02", "2025-06-03").collect()
    inside = sorted(float(i * 7919 % 60000) for i in range(60_000) if i % 3)
    assert (two.runs, two.min, two.max) == (40_000, inside[0], inside[-1])
    assert all(near(inside, two[name], q) for name, q in daily_summaries.PERCENTILES.items())
    assert held.selectExpr("max(length(sketch))").first()[0] < 60_000
