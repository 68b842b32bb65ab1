"""Data-quality checks over landed vendor bars and delivery requests.

Every check is one pass of aggregations; where a check needs both bars and
deliveries, the join is on ``delivery_id`` (deliveries are one row per id).
Exact copies are found by grouping on every column, which Spark does with a
partial aggregate, so copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.text import trimmed
from barwise.functions.calendar import business_days_between, timestamp_lit, utc_date, utc_day
from barwise.functions.numeric import is_null_or_nan, nan_to_null
from barwise.functions.symbols import normalized_symbol
from barwise.operators.features import by_ticker
from barwise.operators.latest import latest_per_key

DAY_SECONDS = 86400
VENDOR_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "adj_close",
    "volume", "dividends", "stock_splits", "delivery_id", "seq_in_delivery",
    "received_at",
]


def seconds_between(start: str, end: str) -> Column:
    """end - start in seconds, with microseconds, as a double."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def with_copy_counts(bars: DataFrame) -> DataFrame:
    """Distinct vendor rows with ``_copies``, the number of identical rows."""
    return bars.groupBy(*VENDOR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


# ------------------------------------------------------------ deliveries

def delivery_status_counts(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("symbol", "status").agg(
        F.count_distinct("delivery_id").alias("requests"),
        F.count_distinct(F.when(F.col("received_at").isNotNull(), F.col("delivery_id"))).alias("landed"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )


def late_deliveries(deliveries: DataFrame, bars: DataFrame,
                    threshold_seconds: int = DAY_SECONDS) -> DataFrame:
    """Deliveries landed more than a day after the request, with bar counts.

    Bars are counted per delivery first (a partial aggregate over the large
    table), and only then joined to the few late deliveries.
    """
    lag = seconds_between("requested_at", "received_at")
    late = deliveries.where(F.col("received_at").isNotNull() & (lag > threshold_seconds))
    counts = bars.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("bars"))
    return (late.join(counts, "delivery_id", "left")
            .select("delivery_id", "symbol", "feed", "requested_at", "received_at",
                    (lag / 3600.0).alias("lag_hours"),
                    F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars")))


def error_kinds(deliveries: DataFrame) -> DataFrame:
    """Failed requests grouped by the text before the first colon."""
    errs = deliveries.where(F.col("status") == "error")
    text = F.col("error_text")
    head = trimmed(F.substring_index(text, ":", 1))
    kind = F.when(text.isNull() | (trimmed(text) == ""), F.lit("unknown")).otherwise(head)
    return errs.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.coalesce(F.max(F.length(text)), F.lit(0)).cast("int").alias("max_length"),
    )


LATENCY_LEVELS = (0.5, 0.9, 0.99)


def delivery_latency_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate landing-delay quantiles per feed and request month.

    ``percentile_approx`` is a mergeable sketch, so each group is summarised
    map-side and never sorted whole; the maximum is exact.
    """
    landed = deliveries.where(F.col("received_at").isNotNull()).withColumn(
        "_delay", seconds_between("requested_at", "received_at"))
    out = landed.groupBy("feed", F.trunc(utc_day("requested_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("_delay", list(LATENCY_LEVELS), accuracy).alias("_q"),
        F.max("_delay").alias("max_seconds"),
    )
    return out.select(
        "feed", "month", "deliveries",
        F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"), "max_seconds")


def delivery_reconciliation(deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Each delivery's status against the bars that landed for it.

    Bars are joined to their delivery's range and symbol, then aggregated
    per delivery_id; the result is full-outer joined with deliveries so that
    bars without a delivery show up as well.
    """
    d = deliveries.select(
        "delivery_id", F.col("symbol").alias("_d_symbol"), "status",
        "range_start", "range_end")
    b = bars.select("delivery_id", "symbol", "trade_date")
    joined = b.join(d.select("delivery_id", "_d_symbol", "range_start", "range_end"),
                    "delivery_id", "left")
    known = F.col("range_start").isNotNull()
    out_of_range = known & ((F.col("trade_date") < F.col("range_start"))
                            | (F.col("trade_date") >= F.col("range_end")))
    foreign = known & ~F.col("symbol").eqNullSafe(F.col("_d_symbol"))
    per_delivery = joined.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("trade_date").alias("dates"),
        F.count_if(out_of_range).alias("out_of_range"),
        F.count_if(foreign).alias("foreign_symbol"),
    )
    full = d.join(per_delivery, "delivery_id", "full_outer")
    bars_n = F.coalesce(F.col("bars"), F.lit(0)).cast("long")
    oor = F.coalesce(F.col("out_of_range"), F.lit(0)).cast("long")
    fs = F.coalesce(F.col("foreign_symbol"), F.lit(0)).cast("long")
    consistent = F.col("status").isNotNull() & (
        ((F.col("status") == "ok") & (oor == 0) & (fs == 0))
        | (F.col("status").isin("empty", "error") & (bars_n == 0)))
    return full.select(
        "delivery_id", F.col("_d_symbol").alias("symbol"), "status",
        bars_n.alias("bars"), F.coalesce(F.col("dates"), F.lit(0)).cast("long").alias("dates"),
        oor.alias("out_of_range"), fs.alias("foreign_symbol"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"))


# ------------------------------------------------------------ bars

def bar_price_conflicts(bars: DataFrame, tolerance: float = 0.01) -> DataFrame:
    close = nan_to_null("close")
    out = bars.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
        F.count(close).alias("_closes"),
        F.count_if(is_null_or_nan("close")).alias("null_closes"),
    )
    return out.where((F.col("_closes") >= 2)
                     & (F.col("max_close") - F.col("min_close") > tolerance)).select(
        "symbol", "trade_date", "rows", "deliveries", "min_close", "max_close", "null_closes")


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Splits and dividends per symbol and session.

    The reported values come from the newest delivery carrying dividends;
    a later delivery that reports 0 withdraws the action.
    """
    positive = (F.col("dividends") > 0) | (F.col("stock_splits") > 0)
    keys = ["symbol", "trade_date"]
    flagged = bars.where(positive).select(*keys).distinct()
    scoped = bars.join(flagged, keys, "left_semi")
    newest = latest_per_key(
        scoped.where(F.col("dividends").isNotNull()), keys,
        ["received_at", "delivery_id"], ["dividends", "stock_splits"])
    reporting = scoped.where(positive).groupBy(*keys).agg(
        F.count_distinct("delivery_id").alias("deliveries"))
    out = reporting.join(newest, keys, "left")
    kind = (F.when(F.col("stock_splits") > 0, F.lit("split"))
            .when(F.col("dividends") > 0, F.lit("dividend"))
            .otherwise(F.lit("withdrawn")))
    return out.select("symbol", "trade_date", kind.alias("kind"), "dividends",
                      "stock_splits", "deliveries")


QUALITY_ISSUES = ["null_price", "nan_close", "zero_price", "crossed_high_low",
                  "null_volume", "zero_volume", "exact_copy"]


def bar_quality_flags(bars: DataFrame) -> DataFrame:
    """Rows and distinct symbols per data-quality issue; every issue present.

    Rows are grouped by all columns first so copies are weighed, not
    repeated; each distinct row then contributes its issues with the weight
    of its copies.
    """
    distinct = with_copy_counts(bars)
    prices = ["open", "high", "low", "close"]
    null_price = F.lit(False)
    for c in prices:
        null_price = null_price | F.col(c).isNull()
    zero = F.lit(False)
    for c in prices + ["adj_close"]:
        zero = zero | (F.col(c) == 0)
    flags = {
        "null_price": null_price,
        "nan_close": F.isnan("close"),
        "zero_price": zero,
        "crossed_high_low": F.col("high") < F.col("low"),
        "null_volume": F.col("volume").isNull(),
        "zero_volume": F.col("volume") == 0,
    }
    issue_structs = [
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(name).alias("issue"), F.col("_copies").alias("w")))
        for name, cond in flags.items()
    ] + [F.when(F.col("_copies") > 1,
                F.struct(F.lit("exact_copy").alias("issue"), (F.col("_copies") - 1).alias("w")))]
    exploded = distinct.select(
        "symbol", F.explode(F.filter(F.array(*issue_structs), lambda x: x.isNotNull())).alias("_i"))
    counted = exploded.groupBy(F.col("_i")["issue"].alias("issue")).agg(
        F.sum(F.col("_i")["w"]).alias("rows"), F.count_distinct("symbol").alias("symbols"))
    spark = bars.sparkSession
    names = spark.createDataFrame([(n,) for n in QUALITY_ISSUES], "issue string")
    return names.join(counted, "issue", "left").select(
        "issue", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("symbols"), F.lit(0)).cast("long").alias("symbols"))


QUARANTINE_RULES = ["exact_copy", "unknown_delivery", "out_of_range", "null_price",
                    "bad_price", "crossed", "bad_volume"]


def quarantine_rule(known: Column) -> Column:
    """First failing rule of a distinct row (after exact copies), or NULL."""
    prices = ["open", "high", "low", "close"]
    null_price = F.lit(False)
    bad_price = F.lit(False)
    for c in prices:
        null_price = null_price | is_null_or_nan(c)
        bad_price = bad_price | (F.col(c) <= 0) | (F.abs(F.col(c)) == F.lit(float("inf")))
    crossed = ((F.col("high") < F.col("low"))
               | (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
               | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
    out_of_range = (F.col("trade_date") < F.col("range_start")) | (F.col("trade_date") >= F.col("range_end"))
    return (F.when(~known, F.lit("unknown_delivery"))
            .when(out_of_range, F.lit("out_of_range"))
            .when(null_price, F.lit("null_price"))
            .when(bad_price, F.lit("bad_price"))
            .when(crossed, F.lit("crossed"))
            .when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit("bad_volume")))


def judge_bars(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct vendor rows with ``_copies`` and ``_rule`` (first failing rule
    of the first copy; later copies are exact copies)."""
    distinct = with_copy_counts(bars)
    ranges = deliveries.select("delivery_id", "range_start", "range_end",
                               F.lit(True).alias("_known"))
    joined = distinct.join(ranges, "delivery_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumn("_rule", quarantine_rule(known))


def quarantine_bars(bars: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with reason).

    Accepted plus quarantined equals the input rows: the first copy of a row
    is judged by the rules, every later copy is quarantined as exact_copy.
    """
    judged = judge_bars(bars, deliveries)
    accepted = judged.where(F.col("_rule").isNull()).select(*VENDOR_COLUMNS)
    first = judged.where(F.col("_rule").isNotNull()).select(
        "delivery_id", "seq_in_delivery", "symbol", "trade_date", F.col("_rule").alias("reason"))
    copies = judged.where(F.col("_copies") > 1).select(
        "delivery_id", "seq_in_delivery", "symbol", "trade_date",
        F.explode(F.array_repeat(F.lit("exact_copy"), (F.col("_copies") - 1).cast("int"))).alias("reason"))
    return accepted, first.unionByName(copies)


# ------------------------------------------------------------ coverage

def symbol_coverage(bars: DataFrame) -> DataFrame:
    out = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("sessions"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct(F.when(F.weekday("trade_date") < 5, F.col("trade_date"))).alias("_wd"),
    )
    span = business_days_between(F.col("first_date"), F.date_add(F.col("last_date"), 1))
    return out.select("symbol", "first_date", "last_date", "sessions",
                      (span - F.col("_wd")).alias("missing_weekdays"), "deliveries")


def missing_sessions(bars: DataFrame) -> DataFrame:
    """Weekdays strictly inside each symbol's span with no bar at all.

    Distinct sessions per symbol, then each session expands to the weekdays
    up to the next present session; the work is bounded by the gaps.
    """
    days = bars.select("symbol", "trade_date").distinct()
    nxt = F.lead("trade_date").over(by_ticker("symbol", "trade_date"))
    gaps = days.withColumn("_next", nxt).where(
        F.col("_next").isNotNull() & (F.datediff(F.col("_next"), F.col("trade_date")) > 1))
    filled = gaps.select(
        "symbol",
        F.explode(F.sequence(F.date_add(F.col("trade_date"), 1),
                             F.date_sub(F.col("_next"), 1))).alias("trade_date"))
    return filled.where(F.weekday("trade_date") < 5)


def stale_symbols(watchlist: DataFrame, bars: DataFrame, as_of, k: int = 5) -> DataFrame:
    asof_date = F.lit(utc_date(as_of))
    last = (bars.where(F.col("received_at") <= timestamp_lit(as_of))
            .groupBy("symbol").agg(F.max("trade_date").alias("last_date")))
    joined = watchlist.select("symbol").join(last, "symbol", "left")
    lag = business_days_between(F.date_add(F.col("last_date"), 1), asof_date).cast("int")
    out = joined.withColumn("lag_weekdays", F.when(F.col("last_date").isNotNull(), lag))
    return out.where(F.col("last_date").isNull() | (F.col("lag_weekdays") >= k)).select(
        "symbol", "last_date", "lag_weekdays")


def watchlist_resolution(watchlist: DataFrame, deliveries: DataFrame) -> DataFrame:
    vendor = deliveries.select(F.col("symbol").alias("_v")).distinct()
    w = watchlist.select("symbol", normalized_symbol("symbol").alias("_cand"))
    exact = vendor.select(F.col("_v").alias("symbol"), F.lit(True).alias("_exact"))
    cand = vendor.select(F.col("_v").alias("_cand"), F.lit(True).alias("_cand_ok"))
    j = w.join(exact, "symbol", "left").join(cand, "_cand", "left")
    rule = (F.when(F.col("_exact"), F.lit("exact"))
            .when(F.col("_cand_ok"), F.lit("normalized"))
            .otherwise(F.lit("unmatched")))
    resolved = (F.when(F.col("_exact"), F.col("symbol"))
                .when(F.col("_cand_ok"), F.col("_cand")))
    res = j.select("symbol", resolved.alias("resolved"), rule.alias("rule"))
    exact_targets = res.where(F.col("rule") == "exact").groupBy("resolved").agg(
        F.count(F.lit(1)).alias("_n_exact"))
    out = res.join(exact_targets, "resolved", "left")
    n_exact = F.coalesce(F.col("_n_exact"), F.lit(0))
    others = n_exact - F.when(F.col("rule") == "exact", 1).otherwise(0)
    return out.select("symbol", "resolved", "rule",
                      (F.col("resolved").isNotNull() & (others > 0)).alias("shadowed"))


# ------------------------------------------------------------ sketches

def approx_symbols_per_session(bars: DataFrame) -> DataFrame:
    """Rows and distinct symbols per session.

    Counted exactly in two keyed aggregations (rows per (session, symbol),
    then per session), each with a map-side partial step: the pairs are few
    next to the rows, and the count is exact even for small sessions, where a
    HyperLogLog sketch may still be off by one.
    """
    pairs = bars.groupBy("trade_date", "symbol").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("trade_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("double").alias("symbols_estimate"))


def approx_top_symbols(bars: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all rows.

    Counting rows per symbol is a partial aggregate (one small record per
    symbol and map task), which is exact and cheaper than any sketch at this
    key count; the share threshold is applied after the total is known.
    """
    per = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # The total is a scalar subquery: computed once, inlined as a value.
    total = bars.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("rows_estimate") >= total * F.lit(min_share)).select(
        "symbol", "rows_estimate", (F.col("rows_estimate") / total).alias("share"))
