"""Ingest landed CSV files as they appear, each file once.

Each micro-batch holds whole files (as ``(file_name, line_no, line)`` rows).
Files already ingested by an earlier batch are skipped by an anti-join on
``file_name`` against the registry of ingested files; the batch's accepted
bars, rejected lines and file names go to partitions named by its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.sources.csv_lines import accepted_bars, classify_lines, rejected_lines
from barwise.streaming.runner import earlier_batches, read_once, write_batch_partition


def csv_ingest_batch(accepted_path: str, rejected_path: str, files_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        seen = earlier_batches(spark, files_path, batch_id, "file_name string, batch_id long")
        fresh = batch.join(seen.select("file_name").distinct(), "file_name", "left_anti")
        classified = classify_lines(fresh)
        write_batch_partition(accepted_bars(classified), accepted_path, batch_id)
        write_batch_partition(rejected_lines(classified), rejected_path, batch_id)
        write_batch_partition(fresh.select("file_name").distinct(), files_path, batch_id)
    return read_once(handle)
