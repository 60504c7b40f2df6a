"""The named queries: pure functions of DataFrames plus ``(spark, data_dir)`` jobs."""
