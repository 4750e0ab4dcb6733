"""Importing real files: same bars as from the table of lines, also for a file
read in many splits, and the same again when imported twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barwise.plans import csv_import
from barwise.sources.csv_files import read_file_lines


@pytest.fixture()
def small_splits(spark):
    """Read files in splits of about 2 kB."""
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write_files(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)


def test_numbers_lines_of_a_split_file(spark, scratch_dir, small_splits):
    write_files(scratch_dir, {"long.csv": "".join(f"{i}\r\n" if i % 7 else "\n" for i in range(1, 5001)), "x/one.csv": "1", "empty.csv": ""})
    lines = read_file_lines(spark, scratch_dir)
    assert lines.groupBy("file_path").count().collect() and lines.count() == 5001
    wrong = lines.where(F.trim(F.regexp_replace("line", "\r", "")) != F.when(F.col("line_no") % 7 != 0, F.col("line_no").cast("string")).otherwise(""))
    assert wrong.collect() == []


def test_importing_again_replaces_a_files_bars(spark, scratch_dir):
    folder, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "bars")
    a = "Date,Close\n2024-01-01,1\n2024-01-02,2\n2024-01-02,3\n\nnever,4\n"
    write_files(folder, {"a.csv": a, "b.csv": "close, DATE\n5,2024-01-01\n"})
    first = sorted(csv_import.import_folder(spark, folder, table).collect())
    assert [tuple(r)[:5] for r in first] == [("a.csv", 4, 2, 1, 1), ("b.csv", 1, 1, 0, 0)]
    assert sorted(csv_import.import_folder(spark, folder, table).collect()) == first
    assert csv_import.imported_bars(spark, table).count() == 3
    write_files(folder, {"a.csv": "Date,Close\n"})
    changed = sorted(csv_import.import_folder(spark, folder, table).collect())
    assert [tuple(r) for r in changed][0] == ("a.csv", 0, 0, 0, 0, None, None)
    assert [r.close for r in csv_import.imported_bars(spark, table).collect()] == [5.0]
