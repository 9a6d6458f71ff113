"""Reading CSV files from folders gives back exactly the line table they were written from."""

from __future__ import annotations

import os
import tempfile

from oracle import duckdb_frame
from profitmart.plans import ingest
from profitmart.sources.csv_files import read_csv_drops


def _write_files(folder: str, lines) -> None:
    by_file: dict[str, list[tuple[int, str]]] = {}
    for name, line_no, line in lines:
        by_file.setdefault(name, []).append((line_no, line))
    for name, rows in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(rows)) + "\n")


def test_round_trip_of_drops(spark, small_dir):
    want = duckdb_frame("SELECT file_name, line_no, source, line FROM csv_drops ORDER BY 1, 2", small_dir)
    folder = tempfile.mkdtemp(prefix="csv-files-")
    _write_files(folder, zip(want.file_name, want.line_no, want.line))
    got = read_csv_drops(spark, folder).orderBy("file_name", "line_no").toPandas()
    assert list(got.columns) == ["file_name", "line_no", "source", "line"]
    assert got.values.tolist() == want.values.tolist()


def test_line_numbers_span_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csv-blocks-")
    # made-up sale lines; small blocks force one file to be read in many parts
    lines = [("sales/big.csv", 1, "InventoryId,Store")] + [
        ("sales/big.csv", i, f"item_{i},{i % 7}") for i in range(2, 5002)
    ]
    _write_files(folder, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_csv_drops(spark, folder)
        assert got.rdd.getNumPartitions() > 5
        rows = {r.line_no: r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {n: line for _, n, line in lines}


def test_ingest_from_files_matches_ingest_from_table(spark, small_dir):
    want = duckdb_frame("SELECT file_name, line_no, source, line FROM csv_drops", small_dir)
    folder = tempfile.mkdtemp(prefix="csv-files-")
    _write_files(folder, zip(want.file_name, want.line_no, want.line))
    out_a, out_b = tempfile.mkdtemp(prefix="ingest-a-"), tempfile.mkdtemp(prefix="ingest-b-")
    from_files = ingest.ingest(spark, read_csv_drops(spark, folder), out_a)
    from_table = ingest.ingest(spark, spark.read.parquet(os.path.join(small_dir, "csv_drops.parquet")), out_b)
    for source in ingest.SOURCES:
        a = sorted(from_files.rows[source].collect(), key=str)
        b = sorted(from_table.rows[source].collect(), key=str)
        assert a == b
