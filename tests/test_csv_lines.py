"""CSV lines: header matching by name, spellings, and rejects."""

from __future__ import annotations

import datetime as dt

from barwise.sources.csv_lines import csv_file_summary, csv_rejects, csv_type_inference, parse_csv_files

# Made-up landed CSV files with the spellings and damage seen in the landing folder.
LINES = [
    ("raw/good.csv", 1, "date,ticker,open,high,low,close,volume\r"),
    ("raw/good.csv", 2, "2024-01-03,GOOD3.SA,10.00,11.00,9.50,10.50,1000\r"),
    ("raw/good.csv", 3, "2024-01-04 00:00:00,GOOD3.SA,10.5,11,10,n/a,2000.0"),
    ("raw/good.csv", 4, " 2024-01-05 , GOOD3.SA , 1 , 2 , 0.5 , NaN , "),
    ("raw/good.csv", 5, "2024-01-08,GOOD3.SA,10,11,9,-,100"),
    ("raw/good.csv", 6, "2024-01-09,GOOD3.SA,10,11,9,\"1,234.50\",100"),
    ("raw/good.csv", 7, "2024-01-10,GOOD3.SA,10,11,9"),
    ("raw/good.csv", 8, "2024-13-45,GOOD3.SA,10,11,9,10,100"),
    ("raw/good.csv", 9, "2024-01-11,,10,11,9,10,100"),
    ("raw/good.csv", 10, "2024-01-12,GOOD3.SA,10,11,9,10,12.5"),
    ("raw/good.csv", 11, "   "),
    ("raw/good.csv", 12, "2024-01-03,GOOD3.SA,10,11,9,10,100"),
    ("raw/last.csv", 1, "date,open,high,low,close,volume,ticker"),
    ("raw/last.csv", 2, "2024-01-03,1.5,2.5,1.0,2.0,7,LAST4.SA"),
    ("raw/bad.csv", 1, "date,ticker,open,high,low,close"),
    ("raw/bad.csv", 2, "2024-01-03,BAD3.SA,1,2,0.5,1.5"),
    ("raw/bad.csv", 3, ""),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_accepted_rows(spark):
    got = {(r["file_name"], r["line_no"]): r for r in parse_csv_files(lines_df(spark)).collect()}
    assert set(got) == {("raw/good.csv", n) for n in (2, 3, 4, 12)} | {("raw/last.csv", 2)}
    r = got[("raw/good.csv", 3)]
    assert (r["date"], r["close"], r["volume"]) == (dt.date(2024, 1, 4), None, 2000)
    r = got[("raw/good.csv", 4)]
    assert (r["ticker"], r["open"], r["close"], r["volume"]) == ("GOOD3.SA", 1.0, None, None)
    r = got[("raw/last.csv", 2)]
    assert (r["ticker"], r["open"], r["close"], r["volume"]) == ("LAST4.SA", 1.5, 2.0, 7)


def test_rejects_first_reason(spark):
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["line"])
           for r in csv_rejects(lines_df(spark)).collect()}
    assert got[("raw/good.csv", 5)][0] == "bad_price"
    assert got[("raw/good.csv", 6)][0] == "field_count"
    assert got[("raw/good.csv", 7)][0] == "field_count"
    assert got[("raw/good.csv", 8)][0] == "bad_date"
    assert got[("raw/good.csv", 9)][0] == "no_ticker"
    assert got[("raw/good.csv", 10)][0] == "bad_volume"
    assert got[("raw/bad.csv", 1)][0] == "bad_header"
    assert got[("raw/bad.csv", 2)][0] == "bad_header"
    assert ("raw/bad.csv", 3) not in got and ("raw/good.csv", 11) not in got
    assert len(got) == 8


def test_file_summary(spark):
    got = {r["file_name"]: r for r in csv_file_summary(lines_df(spark)).collect()}
    g = got["raw/good.csv"]
    assert (g["lines"], g["accepted"], g["rejected"], g["tickers"], g["duplicate_dates"]) == (12, 4, 6, 1, 1)
    assert (g["first_date"], g["last_date"], g["ticker_last"]) == (dt.date(2024, 1, 3), dt.date(2024, 1, 5), False)
    assert got["raw/last.csv"]["ticker_last"] is True
    assert got["raw/bad.csv"]["accepted"] == 0 and got["raw/bad.csv"]["first_date"] is None


def test_type_inference(spark):
    got = {(r["file_name"], r["column_name"]): r["inferred"]
           for r in csv_type_inference(lines_df(spark)).collect()}
    assert got[("raw/good.csv", "date")] == "timestamp"
    assert got[("raw/good.csv", "ticker")] == "string"
    assert got[("raw/good.csv", "close")] == "string"
    assert got[("raw/last.csv", "volume")] == "bigint"
    assert got[("raw/last.csv", "date")] == "date"
    assert got[("raw/bad.csv", "open")] == "bigint"
