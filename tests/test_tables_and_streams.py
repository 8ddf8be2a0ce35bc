import datetime as dt
import os
import tempfile
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from velocast.plans.export import read_csv_back, write_csv
from velocast.sources.tables import outdated_files, read_table, write_shards, write_table
from velocast.streaming import rentals


def test_versions_replace_without_deleting(spark):
    root = tempfile.mkdtemp(prefix="velocast-test-")
    path = f"{root}/t"
    v1 = write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5
    assert read_table(spark, path, v1).count() == 3


def _remove(files):
    for r in files.collect():
        os.remove(unquote(urlparse(r.file).path))


def test_outdated_files_can_be_removed(spark, tmp_path):
    """Readers of the newest two versions see the same rows before and after."""
    path = f"{tmp_path}/whole"
    versions = [write_table(spark.range(n), path) for n in (3, 4, 5, 6)]
    _remove(outdated_files(spark, path, keep=2))
    assert [read_table(spark, path, v).count() for v in versions[2:]] == [5, 6]
    assert outdated_files(spark, path, keep=2).count() == 0

    path, shard = f"{tmp_path}/sharded", F.concat(F.lit("part "), F.col("id") % 3)
    write_table(spark.range(30), path, shard=shard)
    for n in (60, 90):
        write_shards(spark.range(n).where("id % 3 = 1"), path, shard)
    before = sorted(read_table(spark, path).collect())
    outdated = outdated_files(spark, path)
    assert outdated.select("table_version").distinct().count() == 2
    _remove(outdated)
    assert sorted(read_table(spark, path).collect()) == before and len(before) == 50


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up strings that stress quoting: separators, quotes, line breaks, non-ASCII, empty vs null.
    texts = ['a, b', 'say "hi"', "two\nlines", "Fête — été", "", None, "\\N", "\\\\N", "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, s string")
    path = f"{tempfile.mkdtemp(prefix='velocast-test-')}/csv"
    write_csv(df, path)
    back = read_csv_back(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def _write_events(spark, folder, rows, name):
    """Append one Parquet file to a log folder, as an upstream exporter would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = list(zip(*rows))
    table = pa.table(
        {
            "id": pa.array(cols[0], pa.int64()),
            "datetime": pa.array(cols[1], pa.timestamp("us")),
            "user_id": pa.array(cols[2], pa.int64()),
            "location_id": pa.array(cols[3], pa.int64()),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_stream_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="velocast-stream-")
    direct, registered = f"{base}/direct", f"{base}/registered"
    os.makedirs(direct)
    os.makedirs(registered)
    t = dt.datetime(2011, 5, 1, 8, 15)
    _write_events(spark, direct, [(1, t, 10, 1), (2, t, None, 1)], "part1")
    _write_events(spark, registered, [(3, t, 10, 1)], "part1")
    args = dict(checkpoint=f"{base}/ckpt", partials_path=f"{base}/partials", result_path=f"{base}/result")
    first = rentals.run_hourly_demand_stream(spark, direct, registered, **args).first()
    assert (first.rental_count, first.unique_users) == (3, 2)
    # a late rental for the same hour arrives after a restart; the same run again adds nothing
    _write_events(spark, registered, [(4, t, 11, 1), (4, t, 11, 1)], "part2")
    second = rentals.run_hourly_demand_stream(spark, direct, registered, **args)
    again = rentals.run_hourly_demand_stream(spark, direct, registered, **args)
    for result in (second, again):
        row = result.first()
        assert (row.rental_count, row.direct_rentals, row.registered_rentals, row.unique_users) == (5, 2, 3, 3)


def test_sharded_versions_replace_only_touched_shards(spark):
    from velocast.sources.tables import is_sharded

    path = f"{tempfile.mkdtemp(prefix='velocast-test-')}/t"
    base = spark.createDataFrame([("2011-01", 1), ("2011-02", 2), ("2011-03", 3)], "d string, v long")
    write_table(base, path, shard=F.col("d"))
    assert is_sharded(spark, path)
    write_table(spark.createDataFrame([("2011-02", 20), ("2011-02", 21)], "d string, v long"), path, shard=F.col("d"))
    assert sorted(r.v for r in read_table(spark, path).collect()) == [1, 3, 20, 21]
    assert sorted(r.v for r in read_table(spark, path, shards=["2011-02"]).collect()) == [20, 21]
    untouched = [p for p in os.listdir(f"{path}/table_shard=2011-01")]
    assert len(untouched) == 1


def test_stream_replay_after_stop_between_steps(spark):
    """A batch whose partials were appended before a stop is merged when it is replayed."""
    from velocast.operators import demand
    from velocast.sources.readers import read_parquet
    from velocast.sources.schemas import RENTALS

    base = tempfile.mkdtemp(prefix="velocast-stream-")
    direct, registered = f"{base}/direct", f"{base}/registered"
    os.makedirs(direct)
    os.makedirs(registered)
    t = dt.datetime(2011, 6, 1, 9, 40)
    _write_events(spark, direct, [(1, t, 10, 3)], "part1")
    _write_events(spark, registered, [(2, t, 11, 3)], "part1")
    batch = demand.union_sources(read_parquet(spark, direct, RENTALS, "d"), read_parquet(spark, registered, RENTALS, "r"))
    partials, result = f"{base}/partials", f"{base}/result"
    rentals.append_partials(spark, partials, batch, 0)  # stopped here, before the merge
    fold = rentals.hourly_demand_batch(spark, partials, result)
    fold(batch, 0)  # the restarted query replays batch 0
    fold(batch, 0)  # and a second replay changes nothing
    rows = read_table(spark, result).collect()
    assert len(rows) == 1 and (rows[0].rental_count, rows[0].unique_users) == (2, 2)


def test_half_written_versions_and_batches_do_not_count(spark):
    """Files that a stopped write left behind, copied into place without a commit record."""
    path = f"{tempfile.mkdtemp(prefix='velocast-test-')}/t"
    write_table(spark.createDataFrame([("2011-01", 1), ("2011-02", 2)], "d string, v long"), path, shard=F.col("d"))
    left = spark.createDataFrame([("2011-01", 9, "2011-01", "9" * 29)], "d string, v long, table_shard string, table_version string")
    left.write.mode("append").partitionBy("table_shard", "table_version").parquet(path)
    assert sorted(r.v for r in read_table(spark, path).collect()) == [1, 2]

    partials, result = f"{path}-partials", f"{path}-result"
    t = dt.datetime(2011, 6, 1, 9, 40)
    batch = spark.createDataFrame(
        [(t, 1, 10, 1), (t, 1, 11, 0)], "datetime timestamp_ntz, location_id long, user_id long, rental_type_direct int"
    )
    stopped = [(t, 1, 10, 1, 1, "2011-06", f"{0:020d}-stopped")]
    columns = "datetime_hour timestamp_ntz, location_id long, user_id long, n long, n_direct long, table_shard string, table_version string"
    spark.createDataFrame(stopped, columns).write.partitionBy("table_shard", "table_version").parquet(partials)
    fold = rentals.hourly_demand_batch(spark, partials, result)
    fold(batch, 0)
    fold(batch, 0)
    assert [r.rental_count for r in read_table(spark, result).collect()] == [2]


def test_one_large_shard_is_written_by_several_tasks(spark):
    path = f"{tempfile.mkdtemp(prefix='velocast-test-')}/t"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_table(spark.range(1_000_000).withColumn("d", F.lit("2011-01")), path, shard=F.col("d"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(read_table(spark, path).inputFiles()) > 1


def test_sharded_write_computes_rows_once(spark):
    path = f"{tempfile.mkdtemp(prefix='velocast-test-')}/t"
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("2011-01", 1), ("2011-01", 1), (None, 2), ("2011-02", None)], "d string, v long")
    write_table(rows.mapInArrow(count, rows.schema), path, shard=F.col("d"))
    assert made.value == 4
    got = read_table(spark, path)
    assert got.count() == 4 and got.exceptAll(rows).count() == 0


def test_upsert_keeps_rentals_at_month_ends_in_any_time_zone(spark):
    from velocast.plans.upsert import affected_history

    times = [dt.datetime(2011, 3, 1), dt.datetime(2011, 3, 31, 23, 59, 59), dt.datetime(2011, 4, 1), dt.datetime(2011, 2, 28, 23)]
    history = spark.createDataFrame([(t, 1) for t in times], "datetime timestamp_ntz, location_id long")
    touched = history.select(F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("_k_hour"), F.col("location_id").alias("_k_loc"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert affected_history(history, touched, ["2011-03"]).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_partial_counts_do_not_grow_with_the_number_of_batches(spark):
    base = tempfile.mkdtemp(prefix="velocast-stream-")
    batch = spark.createDataFrame(
        [(dt.datetime(2011, 6, 1, 9, 40), 1, 10, 1), (None, 1, 10, 0)],
        "datetime timestamp_ntz, location_id long, user_id long, rental_type_direct int",
    )
    fold = rentals.hourly_demand_batch(spark, f"{base}/partials", f"{base}/result")
    for batch_id in range(3):
        fold(batch, batch_id)
    assert read_table(spark, f"{base}/partials").count() == 2
    assert [r.rental_count for r in read_table(spark, f"{base}/result").collect()] == [3, 3]
