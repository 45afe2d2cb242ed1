"""Hand-computed results on small readings built here, including odd rows.

The readings are made up for the test: a month and year boundary, the hour that
daylight saving skips in Italy, a quoted comma, a missing measure, a sub-zone, a
duplicate row, a tie, a negative value and a country without a short code.
"""

import pytest

from gridstats.operators import ranking as R
from gridstats.operators import stats as S
from gridstats.sources.readings import read_readings

EDGE_CSV = """2021-01-01 00:00:00,Italy,Italy,IT,300.0,360.0,40.0,38.0,src,false,
2021-01-31 23:00:00,Italy,Italy,IT,100.0,160.0,60.0,58.0,src,false,
2021-02-01 00:00:00,Italy,Italy,IT,200.0,260.0,30.0,28.0,"a,b",true,MODEL
2021-03-28 02:00:00,Italy,Italy,IT,,,70.0,68.0,src,false,
2021-12-31 23:00:00,Italy,North,IT-NO,400.0,460.0,20.0,18.0,src,false,
2022-01-01 00:00:00,Italy,Italy,IT,50.0,110.0,90.0,88.0,src,false,
2021-06-01 12:00:00,Sweden,Sweden,SE,4.0,20.0,99.0,70.0,src,false,
2021-06-01 12:00:00,Sweden,Sweden,SE,4.0,20.0,99.0,70.0,src,false,
2021-06-01 13:00:00,Sweden,Sweden,SE,10.0,26.0,96.0,67.0,src,false,
2021-06-01 12:00:00,Norway,Norway,NO,-2.0,10.0,100.0,100.0,src,false,
"""


@pytest.fixture()
def edge(spark, tmp_path):
    path = tmp_path / "edge.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    return read_readings(spark, str(path), "csv")


def test_csv_reader_keeps_quoted_comma_and_nulls(edge):
    rows = edge.collect()
    assert len(rows) == 10
    assert [r.data_source for r in rows if r.is_estimated] == ["a,b"]
    assert [r.carbon_direct for r in rows if r.ts.month == 3] == [None]


def test_yearly_stats(edge):
    got = [tuple(r) for r in S.yearly_stats(edge).collect()]
    assert got == [
        ("2021", "IT", 250.0, 100.0, 400.0, 44.0, 20.0, 70.0),
        ("2022", "IT", 50.0, 50.0, 50.0, 90.0, 90.0, 90.0),
        ("2021", "Norway", -2.0, -2.0, -2.0, 100.0, 100.0, 100.0),
        ("2021", "SE", 6.0, 4.0, 10.0, 98.0, 96.0, 99.0),
    ]


def dates(df):
    return [r.date for r in df.orderBy("position").collect()]


def test_monthly_means_and_rankings(edge):
    monthly = S.monthly_means(edge, "Italy")
    assert [tuple(r) for r in monthly.collect()] == [
        ("2021_01", 200.0, 50.0),
        ("2021_02", 200.0, 30.0),
        ("2021_03", None, 70.0),
        ("2021_12", 400.0, 20.0),
        ("2022_01", 50.0, 90.0),
    ]
    assert dates(R.top_k(monthly, "carbon_intensity", 2)) == ["2021_12", "2021_01"]
    assert dates(R.bottom_k(monthly, "carbon_intensity", 2)) == ["2022_01", "2021_01"]
    assert dates(R.top_k(monthly, "cfe", 2)) == ["2022_01", "2021_03"]
    assert dates(R.bottom_k(monthly, "cfe", 2)) == ["2021_12", "2021_02"]
    assert S.monthly_means(edge, "italy").count() == 0


def test_rank_position_filter_both_ends(edge):
    monthly = S.monthly_means(edge, "Italy")
    rows = R.rank_position_filter(monthly, 3).where("measure = 'carbon_intensity'").collect()
    ends = sorted((r.end, r.position, r.date) for r in rows)
    assert ends == [
        ("first", 1, "2021_12"), ("first", 2, "2021_01"), ("first", 3, "2021_02"),
        ("last", 2, "2021_01"), ("last", 3, "2021_02"), ("last", 4, "2022_01"),
    ]


@pytest.mark.parametrize("zone", ["Europe/Rome", "America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, edge, zone):
    utc_yearly = S.yearly_stats(edge).collect()
    utc_monthly = S.monthly_means(edge).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert S.yearly_stats(edge).collect() == utc_yearly
        assert S.monthly_means(edge).collect() == utc_monthly
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
