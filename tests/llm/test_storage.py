from riskloom.llm.storage import SHUFFLE_CLEANUP, written


def test_written_table_outlives_its_shuffle_files(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count()
    table = written(counts, "counts")
    assert {(r["k"], r["count"]) for r in table.collect()} == {(k, 100) for k in range(10)}
    assert {(r["k"], r["count"]) for r in written(counts, "counts").collect()} == {(k, 100) for k in range(10)}
    assert {(r["k"], r["count"]) for r in counts.collect()} == {(k, 100) for k in range(10)}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == before
