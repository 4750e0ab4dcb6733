"""Mix sources to target weights by repeating or dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import WORD, documents, join_group_facts, saved

MAX_REPEATS = 3
_UNIT = 1 << 52


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from (source, source_size) rows.

    Sources in name order (null last) get the ``weights`` in turn and share
    the sum of all sizes by them.  No source gives more than ``max_repeats``
    times its size; what it cannot give is shared among the others.

    Raising a common level, sources reach their limits in the order of limit
    per weight.  The first source in that order that the level does not fill
    tells the level itself.  The windows run over one row per source."""
    ranked = sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    )
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(choices, F.col("place") % len(weights)))
    ranked = ranked.withColumn("limit", F.col("source_size") * float(max_repeats))
    ranked = ranked.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("full_at", "place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    ranked = ranked.withColumn("level", F.first(fits, ignorenulls=True).over(everything))
    target = F.least("limit", F.col("level") * F.col("weight"))
    return ranked.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def mixed(docs: DataFrame, weights: list[float], seed: int = 17, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add size, source_size, target and copies to ``docs`` (doc_id, source, text).

    A source is to be repeated ``target / source_size`` times.  Each document
    is taken that many times, rounded down, and once more with the remaining
    fraction as probability, decided by a hash of its id: reruns agree.  Rows
    that share an id share the decision.  Documents without words count 0."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(saved(sizes, "source-sizes"), weights, max_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(_UNIT)) / F.lit(float(_UNIT))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return join_group_facts(sized, targets, ["source"]).withColumn("copies", copies)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a 1:2:3 mix of the sources takes."""
    docs = documents(spark, root).select("doc_id", "source", "text")
    return mixed(docs, [1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
