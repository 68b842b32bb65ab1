"""barwise: daily market bars on Spark.

Landed vendor bars and CSV files go in; cleaned bars, per-ticker indicators,
trend-and-seasonality forecasts and data-quality reports come out. Every
operator is a lazy ``DataFrame -> DataFrame`` function, so whole jobs are one
Catalyst plan each and run the same on a laptop and on a cluster.

Layout:

- ``sources``   readers for the landed tables and the landed CSV lines
- ``functions`` column helpers (calendar, symbols, numeric guards)
- ``operators`` the transformations: bar store, cleaning, indicators,
  analytics, quality checks, sketches and forecasting
- ``plans``     multi-stage jobs with sinks: collect, publish, forecast,
  incremental refresh, backfill, the daily run
- ``streaming`` Structured Streaming versions of the incremental jobs
- ``jobs``      one entry point per query, taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
