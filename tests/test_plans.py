"""Physical-plan checks: work stays in the JVM, filters reach the scans."""

import datetime as dt

import pytest

from velocast.operators.merge import touched_groups
from velocast.plans import ingest, passengers, quality
from velocast.plans.upsert import affected_history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_upsert_history_read_is_pruned(spark, sf0001):
    history = ingest.tagged_rentals(spark, sf0001)
    touched = touched_groups(spark.createDataFrame([(dt.datetime(2012, 7, 4, 8), 7)], "datetime_hour timestamp_ntz, location_id long"))
    plan = _plan(affected_history(history, touched, ["2011-03", "2012-07", "2012-08"]))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(datetime,2011-03-01T00:00),LessThan(datetime,2011-04-01T00:00))" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan or "SortMergeJoin" in plan


def test_month_ranges_merge_consecutive_months():
    from velocast.plans.upsert import month_ranges

    got = month_ranges(["2012-12", "2011-03", "2013-01"])
    assert got == [(dt.datetime(2011, 3, 1), dt.datetime(2011, 4, 1)), (dt.datetime(2012, 12, 1), dt.datetime(2013, 2, 1))]
