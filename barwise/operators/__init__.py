"""DataFrame transformations: bar store, cleaning, indicators, analytics,
quality checks, sketches, correlation and forecasting."""
