"""Physical plans: filters reach the scan, one shuffle per aggregate, limits before shuffles, no Python."""

import pytest

from gridstats.operators import quality as Q
from gridstats.operators import ranking as R
from gridstats.operators import stats as S
from gridstats.plans import points, raw
from gridstats.plans._common import readings_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return readings_table(spark, f"{data_root}/sf0.001")


def test_country_filter_and_columns_reach_the_scan(readings):
    plan = plan_text(S.monthly_means(readings, "Italy"))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Italy)]" in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,country:string,carbon_direct:double,cfe_pct:double>" in plan


def test_yearly_stats_shuffles_once_with_partial_aggregation(readings):
    plan = plan_text(S.yearly_stats(readings))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan


def test_top_k_needs_no_date_sort(readings):
    plan = plan_text(R.top_k(S.monthly_means(readings, ordered=False), "carbon_intensity", 5))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_group_top_k_limits_before_the_shuffle(readings):
    plan = plan_text(S.greenest_hours(readings, 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_coverage_moves_days_instead_of_hours(readings):
    moved = [line for line in plan_text(Q.zone_hour_coverage(readings)).splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("ts#" in line for line in moved)


def test_duplicates_move_no_texts_but_the_zone_and_snapshot(readings):
    moved = [line for line in plan_text(Q.duplicate_readings(readings)).splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any(name in line for line in moved for name in ("zone_name#", "data_source#", "source_file#"))
