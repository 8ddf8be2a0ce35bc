"""Table operators: functions from DataFrames to DataFrames, usable with ``df.transform``."""
