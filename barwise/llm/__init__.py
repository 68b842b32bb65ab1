"""Operators for preparing text corpora: quality rules and scores, duplicate
detection, decontamination, tokenization, page extraction, URL filtering and
sharding.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
and one report function taking ``(spark, tables_dir)``. Nothing else in the
library imports this package.
"""
