import tempfile

import pytest

from velocast.operators import columns
from velocast.plans import ingest
from velocast.sources.readers import SchemaMismatch, check_schema
from velocast.sources.schemas import RENTALS


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "x", None), (2, float("nan"), "y", 3)], "k long, a double, s string, b int")
    assert columns.select_numeric(df).columns == ["k", "a", "b"]
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["nope"])
    assert [r.p for r in df.select(columns.presence_flag("a").alias("p")).collect()] == [1, 0]
    assert [r.b for r in columns.fill_missing(df, ["b"], 0).collect()] == [0, 3]
    days = spark.createDataFrame([("Sunday", 1.0), ("Monday", 2.0)], "weekday string, v double")
    assert [r.weekday for r in columns.order_by_category(days, "weekday", ["Monday", "Sunday"]).collect()] == ["Monday", "Sunday"]
    full = columns.reindex_categories(days, "weekday", ["Monday", "Tuesday", "Sunday"]).collect()
    assert [(r.weekday, r.v) for r in full] == [("Monday", 2.0), ("Tuesday", None), ("Sunday", 1.0)]
    assert [r.k for r in columns.preview_rows(df, "k", 1).collect()] == [1]


def test_schema_mismatch_names_table(spark):
    bad = spark.createDataFrame([(1, "2011-01-01")], "id long, datetime string")
    with pytest.raises(SchemaMismatch, match="direct_rentals"):
        check_schema(bad, RENTALS, "direct_rentals")


def test_size_of_csv_files_bounds_their_rentals(spark):
    folder = tempfile.mkdtemp(prefix="velocast-csv-")
    rentals = spark.range(1000).selectExpr("id", "'2012-01-01 08:10:00' datetime", "'' user_id", "'' location_id")
    rentals.write.csv(f"{folder}/plain.csv", header=True, emptyValue="")
    rentals.write.csv(f"{folder}/packed.csv", header=True, emptyValue="", compression="gzip")
    assert 1000 <= ingest.most_csv_rentals(spark, [f"{folder}/plain.csv"]) < 1500
    assert ingest.most_csv_rentals(spark, [f"{folder}/plain.csv", f"{folder}/packed.csv"]) is None
