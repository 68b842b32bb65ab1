"""Vendor downloads with a two-level header.

A multi-symbol download arrives wide: one row per date and one column per
(field, symbol) pair, the pair kept as a struct or map column per field whose
members are the symbols (``Open.PETR4.SA``, ``Close.VALE3.SA``, ...). Long
bars take the first level of the header as the column name, lower-cased with
spaces turned into underscores, and the second level as the ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.schema import RAW_COLUMNS


def normalize_name(name: str) -> str:
    """Lower-case, each space to an underscore; nothing is trimmed."""
    return name.lower().replace(" ", "_")


def _by_ticker(field: T.StructField) -> Column:
    """A field of a download as a map from ticker to value."""
    column = F.col(f"`{field.name}`")
    kind = "long" if normalize_name(field.name) == "volume" else "double"
    if isinstance(field.dataType, T.MapType):
        return column.cast(f"map<string,{kind}>")
    members = [x for m in field.dataType.fields for x in (F.lit(m.name), column.getField(m.name).cast(kind))]
    return F.create_map(*members)


def wide_to_long(wide: DataFrame, date_column: str = "Date") -> DataFrame:
    """Long bars ``(date, ticker, <fields>)`` from a wide download.

    Every struct or map column is a field; its members are tickers. Maps also
    hold tickers that differ only by case, and any number of them. Rows whose
    fields are all NULL are dropped. Fields absent from the download are NULL;
    fields beyond the raw bar columns are dropped.
    """
    fields = {normalize_name(f.name): _by_ticker(f) for f in wide.schema.fields
              if isinstance(f.dataType, (T.StructType, T.MapType))}
    fields = {name: F.coalesce(v, F.map_from_arrays(F.array().cast("array<string>"), F.array()).cast(
        "map<string,long>" if name == "volume" else "map<string,double>")) for name, v in fields.items()}
    tickers = F.array_distinct(F.flatten(F.array(*[F.map_keys(v) for v in fields.values()])))
    # Looking tickers up one by one would pass over all of a session's for each. Sorted,
    # with the absent ones filled in, all fields have the same ticker at the same place.
    held = wide.select(F.col(date_column).cast("date").alias("date"), tickers.alias("_tickers"),
                       *[v.alias(f"_{name}") for name, v in fields.items()])

    def in_order(name: str) -> Column:
        values = F.col(f"_{name}")
        absent = F.transform(F.array_except("_tickers", F.map_keys(values)), lambda t: F.struct(
            t.alias("key"), F.lit(None).cast("long" if name == "volume" else "double").alias("value")))
        return F.sort_array(F.concat(F.map_entries(values), absent)).alias(name)

    rows = held.select("date", F.explode(F.arrays_zip(*[in_order(name) for name in fields])).alias("_row"))
    long = rows.select("date", F.col(f"_row.{next(iter(fields))}.key").alias("ticker"),
                       *[F.col(f"_row.{name}.value").alias(name) for name in fields])
    missing = [c for c in RAW_COLUMNS if c not in long.columns]
    return (long.dropna("all", subset=list(fields))
            .withColumns({c: F.lit(None).cast("long" if c == "volume" else "double") for c in missing})
            .select(*RAW_COLUMNS))
