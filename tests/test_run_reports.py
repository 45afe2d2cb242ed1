"""Run reports against DuckDB statements, and the approximate and iterative reports against brute force."""

import math
import statistics

import duckdb
import pytest

OPS = "gridstats.operators"


def _distinct_runs(tables):
    return duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{tables}/run_timings.parquet')").fetchall()


def _clip(values, sigmas=3.0):
    kept = list(values)
    rounds = 0
    while len(kept) >= 3:
        mean = statistics.fmean(kept)
        sd = statistics.stdev(kept)
        nxt = [v for v in kept if abs(v - mean) <= sigmas * sd]
        if len(nxt) == len(kept):
            break
        kept = nxt
        rounds += 1
    return rounds, kept


def test_rankings_with_k_beyond_the_months(spark, data_root):
    from gridstats.plans import grid

    tables = f"{data_root}/sf0.001"
    months = grid.monthly_means(spark, tables).count()
    for job in (grid.carbon_top, grid.cfe_bottom):
        assert job(spark, tables, k=months + 10).count() <= months
    cfe = grid.rank_periods(spark, tables, measure="cfe").collect()
    assert [r.position for r in cfe] == list(range(1, len(cfe) + 1))
    assert all(a.cfe >= b.cfe for a, b in zip(sorted(cfe, key=lambda r: r.position), sorted(cfe, key=lambda r: r.position)[1:]))
