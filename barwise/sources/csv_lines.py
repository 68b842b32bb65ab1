"""Per-symbol CSV files landed as text lines.

The landing folder holds CSV files written by several tools: columns in
different orders, dates with or without a time, numbers with 2 or 17
decimals, volumes written as ``1234.0``, stray spaces and carriage returns,
and damaged lines. Files arrive here as rows ``(file_name, line_no, line)``.

Parsing is pure column expressions: each line is split once, its fields are
matched to the file's header by name, and every rule is a regular-expression
test. Lines are joined to their file's header with an equi-join on
``file_name``; AQE splits the join if one file is much larger than the rest.
Nothing is collected, and no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.text import trimmed

BAR_FIELDS = ["date", "ticker", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close"]

# Words that stand for a missing price (compared case-insensitively).
NULL_PRICE_WORDS = ["n/a", "nan", "null"]
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INTEGER_VOLUME_RE = r"^[+-]?[0-9]+(\.0+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"

REJECT_REASONS = ["bad_header", "field_count", "bad_date", "no_ticker",
                  "bad_price", "bad_volume"]


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_trimmed(c: Column) -> Column:
    """Fields split on commas, each trimmed of white space."""
    return F.transform(F.split(c, ",", -1), trimmed)


def _text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", strip_one_cr(F.col("line")))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its lower-cased header fields and whether they name
    the seven bar fields once each."""
    head = _text(lines.where(F.col("line_no") == 1))
    names = F.transform(split_trimmed(F.col("_text")), lambda x: F.lower(x))
    wanted = F.array_sort(F.array(*[F.lit(f) for f in BAR_FIELDS]))
    return head.select(
        "file_name",
        names.alias("_header"),
        (F.array_sort(names) == wanted).alias("_header_ok"),
    )


def _field(name: str) -> Column:
    return F.element_at(F.col("_fields"), F.array_position(F.col("_header"), name).cast("int"))


def _is_null_word(c: Column) -> Column:
    return (c == "") | F.lower(c).isin(NULL_PRICE_WORDS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header, parsed fields and first failing rule.

    ``_reason`` is NULL for an accepted data line; ``_ignored`` marks blank
    data lines, which are neither accepted nor rejected.
    """
    text = _text(lines).withColumn("_fields", split_trimmed(F.col("_text")))
    with_head = text.join(headers(lines), "file_name", "left")
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    ignored = (F.col("line_no") > 1) & (trimmed(F.col("_text")) == "")

    date_s = _field("date")
    ticker_s = _field("ticker")
    price_bad = F.lit(False)
    for p in PRICE_FIELDS:
        v = _field(p)
        price_bad = price_bad | ~(_is_null_word(v) | v.rlike(DECIMAL_RE))
    vol = _field("volume")
    reason = (F.when(~header_ok, F.lit("bad_header"))
              .when(F.col("line_no") == 1, F.lit(None))
              .when(F.size("_fields") != 7, F.lit("field_count"))
              .when(~date_s.rlike(DATE_RE)
                    | F.try_to_date(F.substring(date_s, 1, 10), "yyyy-MM-dd").isNull(),
                    F.lit("bad_date"))
              .when(ticker_s == "", F.lit("no_ticker"))
              .when(price_bad, F.lit("bad_price"))
              .when(~((vol == "") | (vol.rlike(INTEGER_VOLUME_RE) & _volume(vol).isNotNull())), F.lit("bad_volume")))
    return with_head.withColumns({"_ignored": ignored, "_reason": reason})


def _price(name: str) -> Column:
    v = _field(name)
    return F.when(_is_null_word(v), F.lit(None).cast("double")).otherwise(
        v.try_cast("double"))


def _volume(c: Column) -> Column:
    """The whole part as a number; NULL when it is none or too large."""
    return F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("long")


def accepted_bars(classified: DataFrame) -> DataFrame:
    """Typed bars of the accepted data lines, values taken by header name."""
    ok = classified.where(
        (F.col("line_no") > 1) & ~F.col("_ignored") & F.col("_reason").isNull())
    vol = _field("volume")
    return ok.select(
        "file_name", "line_no",
        F.try_to_date(F.substring(_field("date"), 1, 10), "yyyy-MM-dd").alias("date"),
        _field("ticker").alias("ticker"),
        *[_price(p).alias(p) for p in PRICE_FIELDS],
        _volume(vol).alias("volume"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first rule they break and the raw text."""
    rej = classified.where(~F.col("_ignored") & F.col("_reason").isNotNull())
    return rej.select("file_name", "line_no", F.col("_reason").alias("reason"), "line")


def parse_csv_files(lines: DataFrame) -> DataFrame:
    return accepted_bars(classify_lines(lines))


def csv_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(classify_lines(lines))


def csv_file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: layout, accepted and rejected counts, symbol and date
    span, and repeated (ticker, date) pairs among accepted lines.

    One pass over the classified lines; the repeats are accepted lines minus
    distinct accepted keys.
    """
    c = classify_lines(lines)
    accepted = (F.col("line_no") > 1) & ~F.col("_ignored") & F.col("_reason").isNull()
    rejected = ~F.col("_ignored") & F.col("_reason").isNotNull()
    date_v = F.try_to_date(F.substring(_field("date"), 1, 10), "yyyy-MM-dd")
    ticker_v = _field("ticker")
    key = F.when(accepted, F.struct(ticker_v.alias("t"), date_v.alias("d")))
    grouped = c.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1,
                     F.element_at(F.col("_header"), -1) == "ticker")).alias("_ticker_last"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(rejected).alias("rejected"),
        F.count_distinct(F.when(accepted, ticker_v)).alias("tickers"),
        F.min(F.when(accepted, date_v)).alias("first_date"),
        F.max(F.when(accepted, date_v)).alias("last_date"),
        F.count_distinct(key).alias("_keys"),
    )
    return grouped.select(
        "file_name",
        F.coalesce(F.col("_ticker_last"), F.lit(False)).alias("ticker_last"),
        "lines", "accepted", "rejected", "tickers", "first_date", "last_date",
        (F.col("accepted") - F.col("_keys")).alias("duplicate_dates"),
    )


# Tokens a header-based CSV reader takes as missing.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"]
INTEGER_RE = r"^[+-]?[0-9]+$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
PLAIN_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def csv_type_inference(lines: DataFrame) -> DataFrame:
    """Per file and header position, the type a header-based reader infers.

    Data lines are those after line 1 with as many fields as the header. Each
    field becomes one row via ``posexplode``; one aggregation per
    (file, position) decides the narrowest type fitting every non-missing
    value: bigint, double, date, timestamp, else string (double when all are
    missing).
    """
    text = _text(lines)
    head = (text.where(F.col("line_no") == 1)
            .select("file_name",
                    F.transform(split_trimmed(F.col("_text")),
                                lambda x: F.lower(x)).alias("_header")))
    data = (text.where(F.col("line_no") > 1)
            .withColumn("_fields", split_trimmed(F.col("_text")))
            .join(head, "file_name")
            .where(F.size("_fields") == F.size("_header")))
    cells = data.select("file_name", F.posexplode("_fields").alias("_pos", "_v"))
    present = ~F.col("_v").isin(MISSING_TOKENS)
    stats = cells.groupBy("file_name", "_pos").agg(
        F.count_if(present).alias("non_null"),
        F.count_if(present & ~F.col("_v").rlike(INTEGER_RE)).alias("_not_int"),
        F.count_if(present & ~F.col("_v").rlike(DECIMAL_RE)).alias("_not_num"),
        F.count_if(present & ~F.col("_v").rlike(PLAIN_DATE_RE)).alias("_not_date"),
        F.count_if(present & ~F.col("_v").rlike(TIMESTAMP_RE)).alias("_not_ts"),
    )
    columns = head.select("file_name", F.posexplode("_header").alias("_pos", "column_name"))
    joined = columns.join(stats, ["file_name", "_pos"], "left")
    nn = F.coalesce(F.col("non_null"), F.lit(0))
    inferred = (F.when(nn == 0, F.lit("double"))
                .when(F.col("_not_int") == 0, F.lit("bigint"))
                .when(F.col("_not_num") == 0, F.lit("double"))
                .when(F.col("_not_date") == 0, F.lit("date"))
                .when(F.col("_not_ts") == 0, F.lit("timestamp"))
                .otherwise(F.lit("string")))
    return joined.select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("position"),
        "column_name", inferred.alias("inferred"), nn.cast("long").alias("non_null"))
