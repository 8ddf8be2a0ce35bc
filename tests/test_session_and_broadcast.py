from velocast.operators.broadcast import bounded_broadcast
from velocast.operators.ordered import running_totals
from velocast.session import scratch_path, shared_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(facts.join(bounded_broadcast(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(bounded_broadcast(small, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder)


def test_known_sizes_are_not_counted(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(10).mapInArrow(count, "id long")
    bounded_broadcast(rows, rows=10)
    assert read.value == 0
    bounded_broadcast(rows, max_rows=10, rows=11)  # may still be few enough
    assert read.value == 10
    # a pass for the limits, one for the totals of the ranges, one for the result
    read.value = 0
    totals = running_totals(rows, "id", ["id"]).select("id", "cum_id").collect()
    assert sorted(map(tuple, totals)) == [(i, i * (i + 1) // 2) for i in range(10)]
    assert read.value == 30
