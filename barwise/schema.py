"""Column lists and schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Raw bars as collected: one row per (ticker, date).
RAW_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]

RAW_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

INDICATOR_COLUMNS = [
    "ma_7", "ma_21", "ma_30", "daily_return", "cumulative_return",
    "volatility_21d", "volume_ma_21", "volume_ratio", "price_range_pct",
]

FEATURE_COLUMNS = RAW_COLUMNS + INDICATOR_COLUMNS

FEATURE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS])

# The latest known vendor bar per (symbol, trade_date).
STORE_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "adj_close",
    "volume", "dividends", "stock_splits", "delivery_id", "received_at",
]

VENDOR_VALUE_COLUMNS = [
    "open", "high", "low", "close", "adj_close", "volume", "dividends",
    "stock_splits",
]

VENDOR_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("seq_in_delivery", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

FORECAST_COLUMNS = [
    "date", "predicted_close", "lower_bound", "upper_bound", "ticker",
    "is_forecast",
]

FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("predicted_close", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("is_forecast", T.BooleanType()),
])
