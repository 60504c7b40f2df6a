"""Spark-native analytics for a film catalog and labelled time series.

The package turns messy catalog text into typed tables and answers catalog
questions over them; it turns landed market-API polls into metric samples;
and it evaluates trailing-window, counter-rate and alert queries over scraped
samples, in batch and with Structured Streaming.

Layout:

* ``functions``  -- column expressions (literal parsing, cleaning, rounding, time)
* ``sources``    -- readers and writers for raw tables, polls, samples and reports
* ``operators``  -- DataFrame operators: ingest, de-duplication, time-series grid
  operators, market mapping and report shaping
* ``plans``      -- the named queries, each a function of DataFrames and a
  ``(spark, data_dir)`` job that reads the tables and runs it
* ``streaming``  -- the continuous versions of the market and metric jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
