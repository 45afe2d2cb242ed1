"""The line store: whole batches, each line once."""

from gridstats.sources.linestore import LineWriter, commit_lines, stored_lines


def held(spark, path):
    return sorted(r.line for r in stored_lines(spark, path).collect())


def test_batches_are_replaced_whole(spark, tmp_out):
    lines = lambda a, b: spark.range(a, b, 1, 7).selectExpr("'m f=' || id || ' 1' line")
    text = lambda a, b: sorted(f"m f={i} 1" for i in range(a, b))
    commit_lines(lines(0, 12_000), tmp_out, "one")
    commit_lines(lines(12_000, 12_003), tmp_out, "two")
    assert held(spark, tmp_out) == text(0, 12_003)
    commit_lines(lines(0, 5), tmp_out, "one")
    assert held(spark, tmp_out) == sorted(text(0, 5) + text(12_000, 12_003))
    for batch in ("one", "two"):
        commit_lines(lines(0, 0), tmp_out, batch)
    assert held(spark, tmp_out) == []


def test_lines_of_a_task_that_ran_again_count_once(spark, tmp_out):
    writer = LineWriter(f"file://{tmp_out}", "b")

    def cut_off():
        yield ("lost",)
        raise OSError("made up")

    try:
        writer.write(cut_off())
    except OSError:
        pass
    writer.write(iter([("a",), ("b",)]))  # finished, but its message was lost with the executor
    writer.commit([writer.write(iter([("a",), ("b",)])), writer.write(iter([("c",)]))])
    assert held(spark, tmp_out) == ["a", "b", "c"]
    writer.abort([writer.write(iter([("never",)])), None])
    assert held(spark, tmp_out) == ["a", "b", "c"]
