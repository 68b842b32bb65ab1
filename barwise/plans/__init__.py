"""Multi-stage jobs with sinks: collection, publishing, forecasting,
stores, incremental refresh, backfill and the daily run."""
