"""As-of join: for each moment, the next row of the same key.

A plain range join would compare every moment with all later rows of its key,
and a window over the key would put a busy key into one task.  Here time is cut
into spans.  Inside its own span a moment is joined on (key, span), so a busy
key is spread over as many join keys as it has spans.  A moment with no row left
in its span takes the first row of the next span that has one, from a table of
one row per key and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_rows(
    moments: DataFrame, rows: DataFrame, key: str, at: str, time: str, values: Sequence[str], span_seconds: int = 900
) -> DataFrame:
    """Add struct ``next`` to ``moments``: ``time`` and ``values`` of the first
    row of ``rows`` with the same ``key`` and ``time`` at or after ``at``.

    Of rows at one time the least ``values`` count, in the order given.  ``next``
    is null if no row follows.  Both times are timestamps; a moment or row with
    a null key or time finds, or is, nothing."""

    def span(column: str) -> Column:
        return F.floor(F.unix_seconds(column) / span_seconds)

    row = F.struct(time, *values)
    rows = rows.where(F.col(time).isNotNull()).select(F.col(key), span(time).alias("_span"), row.alias("_row"))
    places = moments.where(F.col(at).isNotNull()).select(F.col(key), F.col(at), span(at).alias("_span")).distinct()

    inside = rows.join(places, [key, "_span"]).where(F.col(f"_row.{time}") >= F.col(at))
    inside = inside.groupBy(key, at).agg(F.min("_row").alias("_inside"))

    # Latest span first, so that what lies behind a row has come before it.
    later = Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(key, "_span").agg(F.min("_row").alias("_first"))
    spans = places.groupBy(key, "_span").agg(F.collect_list(at).alias("_at"))
    after = firsts.join(spans, [key, "_span"], "full").withColumn("_after", F.last("_first", ignorenulls=True).over(later))
    after = after.select(key, F.explode("_at").alias(at), "_after")

    found = moments.join(inside, [key, at], "left").join(after, [key, at], "left")
    return found.withColumn("next", F.coalesce("_inside", "_after")).drop("_inside", "_after")
