"""The whole run from raw files to the store."""

from gridstats.plans import publish
from gridstats.sources.points import FolderSink


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_store_holds_every_result_and_a_second_run_changes_nothing(spark, data_root, tmp_path):
    tables, out, store = f"{data_root}/sf0.001", str(tmp_path / "out"), tmp_path / "store"
    store.mkdir()
    held = lambda s: s.read.text(str(store)).withColumnRenamed("value", "line")
    found = rows(publish.publish_results(spark, tables, "Sweden", out_dir=out, sender=FolderSink(str(store)), stored=held))
    assert found == rows(publish.publish_results(spark, tables, "Sweden", out_dir=out, sender=FolderSink(str(store)), stored=held))
    assert found == rows(publish.publish_results(spark, tables, "Sweden", out_dir=out))

    yearly = spark.read.option("header", "true").csv(f"{out}/query_1").count()
    monthly = spark.read.option("header", "true").csv(f"{out}/query_2/by_date").count()
    assert yearly and monthly
    assert len({r[:3] for r in found if r[0] == "query_1"}) == yearly
    assert len({r[1] for r in found if r[0] == "query_2"}) == monthly
    timings = [r.line.split(",")[0] for r in held(spark).collect() if r.line.startswith("t_q")]
    assert sorted(set(timings)) == ["t_q1", "t_q2"]
