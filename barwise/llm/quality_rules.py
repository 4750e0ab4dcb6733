"""Rule-based quality filter whose limits adapt to each language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import WORD, documents, join_group_facts, saved

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A rule rejects a document above the upper quartile of its group by more than
# SPREADS interquartile ranges, and by at least the margin named here.
SPREADS = 4.0
MARGINS = {"symbol_rate": 0.05, "dup_line_rate": 0.3, "word_length": 4.0}
GROUP_STRENGTH = 100  # a source counts as much as its language from so many documents on
# Rates are counted in buckets, each this much wider than the one before.
BUCKET_GROWTH = 1.01
ZERO_BUCKET = -100_000


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words from ``words``: how many words lie in a window of
    eight words that the same text holds twice or more."""
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))
        ),
    ).otherwise(F.array().cast("array<long>"))
    docs = docs.withColumn("n_words", F.size("words").cast("long")).withColumn("windows", windows).drop("words")
    # Few texts repeat anything; only those are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    docs = docs.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def twice(window: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1)["hash"], F.get("placed", i + 1)["hash"]
        return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

    docs = docs.withColumn("found", F.sort_array(F.filter("placed", twice)["at"])).drop("placed")
    reach = F.transform(
        "found", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(reach, F.lit(0), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("found")


def text_measures(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, lang, source, text).

    A null text has no words.  Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    docs = docs.select(
        "doc_id", "lang", "source",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    docs = docs.withColumn("n_lines", F.size("lines").cast("long"))
    docs = docs.withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines"))).drop("lines")
    return repeated_words(docs)


def rates() -> dict[str, Column]:
    some = F.col("n_words") > 0
    return {
        "symbol_rate": F.when(some, F.col("n_symbols") / F.col("word_chars")),
        "dup_line_rate": F.when(some, F.col("n_dup_lines") / F.col("n_lines")),
        "word_length": F.when(some, F.col("word_chars") / F.col("n_words")),
    }


def quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, name, low, high, n): quartiles of the rates in sketches ``counts``,
    at most one percent too high."""
    counts = counts.groupBy(*keys, "name", "bucket").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*keys, "name")
    reached = F.sum("n").over(w.orderBy("bucket")) / F.sum("n").over(w)
    rate = F.when(F.col("bucket") == ZERO_BUCKET, 0.0).otherwise(F.pow(F.lit(BUCKET_GROWTH), F.col("bucket")))
    counts = counts.select(*keys, "name", "n", rate.alias("rate"), reached.alias("reached"))
    low, high = (F.min(F.when(F.col("reached") >= q, F.col("rate"))) for q in (0.25, 0.75))
    return counts.groupBy(*keys, "name").agg(low.alias("low"), high.alias("high"), F.sum("n").alias("n"))


def adaptive_limits(measures: DataFrame) -> DataFrame:
    """The highest rates allowed in each language and source.

    A group's sketch of a rate is the number of documents in each of its
    buckets.  Sketches merge by adding, in any order with the same result.  The
    quartiles of a source are drawn towards those of its language, the more the
    fewer documents it has."""
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), c.alias("rate")) for k, c in rates().items()]))
    bucket = F.when(F.col("_.rate") > 0, F.ceil(F.log("_.rate") / math.log(BUCKET_GROWTH))).otherwise(ZERO_BUCKET)
    found = measures.where("n_words > 0").select("lang", "source", named.alias("_"))
    found = found.groupBy("lang", "source", "_.name", bucket.cast("int").alias("bucket")).agg(F.count("*").alias("n"))
    sketches = saved(found, "rate-sketches")
    languages = quartiles(sketches, ["lang"]).select("lang", "name", F.col("low").alias("lang_low"), F.col("high").alias("lang_high"))
    own = join_group_facts(quartiles(sketches, ["lang", "source"]), saved(languages, "language-quartiles"), ["lang", "name"])

    def drawn(side: str) -> Column:
        return (F.col("n") * F.col(side) + GROUP_STRENGTH * F.col(f"lang_{side}")) / (F.col("n") + GROUP_STRENGTH)

    spread, margin = SPREADS * (drawn("high") - drawn("low")), F.lit(0.0)
    for name, least in MARGINS.items():
        margin = F.when(F.col("name") == name, least).otherwise(margin)
    own = own.withColumn("limit", drawn("high") + F.greatest(spread, margin))
    return own.groupBy("lang", "source").agg(*[F.max(F.when(F.col("name") == k, F.col("limit"))).alias(f"max_{k}") for k in MARGINS])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether the rules keep it.

    Rejected are documents of under 20 words, those with over 30 % of their
    words in repeated windows, and those beyond a limit of their group."""
    measures = saved(text_measures(docs), "text-measures")
    judged = join_group_facts(measures, saved(adaptive_limits(measures), "limits"), ["lang", "source"])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    beyond = F.lit(False)
    for name, rate in rates().items():
        beyond = beyond | F.coalesce(rate > F.col(f"max_{name}"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~beyond).alias("kept"),
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule verdicts over the whole ``documents`` table."""
    return quality_verdicts(documents(spark, root))
