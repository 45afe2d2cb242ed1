"""Rankings called from SQL equal those of the jobs."""

from compare import assert_same_rows, load_sql

from gridstats.plans import grid


def test_rankings_match_sql(spark, data_root):
    assert_same_rows(grid.monthly_rankings_sql(spark, f"{data_root}/odd"), f"{data_root}/odd", load_sql("gridstats.operators", "monthly_rankings_sql"))


def test_functions_take_a_country_and_a_number(spark, data_root):
    tables = f"{data_root}/sf0.01"
    grid.register_rankings(spark, tables)
    for name in grid.RANKING_FUNCTIONS:
        job = getattr(grid, name)(spark, tables, "Sweden", 3)
        assert spark.sql(f"SELECT * FROM {name}('Sweden', 3) ORDER BY position").collect() == job.orderBy("position").collect() != []
    assert spark.sql("SELECT * FROM cfe_top()").count() == 5 and spark.sql("SELECT * FROM cfe_top('Nowhere')").count() == 0
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Sweden)]" in spark.sql("SELECT * FROM cfe_top('Sweden')")._jdf.queryExecution().executedPlan().toString()
