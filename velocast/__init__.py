"""velocast: cycle-hire demand features and passenger-survival classification on Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   - declared schemas, validated readers, versioned Parquet tables, CSV export.
* ``functions`` - column expressions (hour buckets, calendar and cyclical features, sigmoid).
* ``operators`` - table operators (hourly rollups, joins, dense series, profiles, splits,
  scaling, training, scoring and evaluation).
* ``plans``     - whole jobs that read a folder of input tables and compose the operators.
* ``streaming`` - the incremental forms of the hourly rollup and the event enrichment.

Every operator keeps the work inside Spark: only statistics, gradients and coefficients
ever reach the Python driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
