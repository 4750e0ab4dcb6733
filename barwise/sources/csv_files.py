"""Lines of text files with their place in the file.

Spark reads a large file in several splits, so no task knows how many lines come
before its own.  Lines are numbered inside their split first; the splits' sizes,
one small row each, then give the number in the file.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.sources.tables import written


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, line_no, line) of all files under ``folder``.

    ``file_path`` is relative to the folder.  Lines end at line feeds only; an
    empty file has none.  The lines are copied to the session's scratch folder
    first: splits may be cut differently when files are read a second time."""
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    inside = "^.*?" + re.escape(urlparse(folder).path.rstrip("/")) + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = text.select(
        F.regexp_replace(path, inside, "").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    lines = written(lines, "file-lines")
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(splits, ["file_path", "split"]).select("file_path", number.cast("int").alias("line_no"), "line")
