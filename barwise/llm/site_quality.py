"""Quality of documents, from their texts and from the sites they come from.

One linear model gives each text log odds of good quality, another of being
free of toxic language, as a few words can make a good text toxic.  The mean
verdicts of a source, and of a language within the source, correct the quality:
a group with few documents is drawn towards the level above it (the whole
corpus, or the source), by as much as the groups of the corpus resemble each
other.  A document must reach a limit in both, set on labels held out of a fit;
that of quality is set on the corrected odds, as they are what it is applied to.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import documents, join_group_facts, saved
from barwise.llm.words import ALPHANUMERIC, hash_words, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_ROWS = 20_000
WORD_FEATURES = 1 << 18
PIECE_TEXTS = 4000  # training texts gone through at once
RARE = 4  # a word must be in so many training texts to get a weight
LEVELS = np.array([0.001, 0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.8])
SHAPES = 6
FEATURES = WORD_FEATURES + SHAPES * (len(LEVELS) + 1)
MAX_STRENGTH = 1000.0  # pseudo-documents with which a parent group may count

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = ALPHANUMERIC & ~np.array([48 <= b <= 57 for b in range(256)])
_SIGN = ~ALPHANUMERIC & np.array([b > 32 for b in range(256)])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature): the words that a text has, and for each shape
    measure the level it reaches."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    spaced = split_words(texts)
    code = (hash_words(words) % np.uint64(WORD_FEATURES)).astype(np.int64)
    pairs = np.unique(words.text * WORD_FEATURES + code)
    text, feature = np.divmod(pairs, WORD_FEATURES)
    n = len(texts)

    edge = np.concatenate([[0], np.cumsum([len(t or b"") for t in texts.cast(pa.binary()).to_pylist()])])

    def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[spaced.data])])
        return np.diff(total[edge]) / np.maximum(of, 1)

    size, count = np.diff(edge), np.diff(words.first)
    letters = share(_LETTER, np.ones(n))
    measures = [
        share(_UPPER, letters), share(_SIGN, size), share(~_LETTER, size), np.bincount(text, minlength=n) / np.maximum(count, 1),
        20 / np.maximum(count, 20), count / np.maximum(size, 1),
    ]
    shapes = [WORD_FEATURES + i * (len(LEVELS) + 1) + np.searchsorted(LEVELS, m) for i, m in enumerate(measures)]
    return np.concatenate([text, np.tile(np.arange(n), SHAPES)]), np.concatenate([feature, *shapes])


@dataclass
class TextModel:
    weights: np.ndarray
    bias: float
    limit: float = 0.0  # the log odds to be reached

    def log_odds(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(text, self.weights[feature], minlength=n) + self.bias


def fit(feature: np.ndarray, count: np.ndarray, label: np.ndarray, steps: int = 200, penalty: float = 0.01) -> TextModel:
    """Logistic regression by gradient steps scaled for each feature (Adam).

    A feature counts by the log ratio of its shares in the two classes, so a few
    telling words are not outweighed by the many others of a text.
    ``feature`` lists the features of one text after the other, ``count`` of
    them for each.  A step adds up its slope over pieces of PIECE_TEXTS texts,
    so it needs little memory beside that list."""
    often = np.bincount(feature, minlength=FEATURES) >= RARE
    kept = np.flatnonzero(often)
    place = np.zeros(FEATURES, np.int32)
    place[kept] = np.arange(len(kept))
    known = often[feature]
    text = np.repeat(np.arange(len(label), dtype=np.int32), count)[known]
    code = place[feature[known]]
    starts = np.arange(0, len(label), PIECE_TEXTS, dtype=np.int32)
    cuts = np.append(np.searchsorted(text, starts), len(text))
    inside = np.zeros(len(kept))
    for start, a, b in zip(starts, cuts, cuts[1:]):
        inside += np.bincount(code[a:b], label[text[a:b]], minlength=len(kept))
    outside, total = np.bincount(code, minlength=len(kept)) - inside, label.sum()
    scale = np.log((inside + 1) / (total + 2)) - np.log((outside + 1) / (len(label) - total + 2))
    weight, mean, square = (np.zeros(len(kept) + 1) for _ in range(3))
    share = np.clip(label.mean(), 0.01, 0.99) if len(label) else 0.5
    weight[-1] = np.log(share / (1 - share))
    for step in range(1, steps + 1 if len(label) else 1):
        slope, scaled = np.zeros(len(kept) + 1), weight[:-1] * scale
        for start, a, b in zip(starts, cuts, cuts[1:]):
            clean, own = label[start : start + PIECE_TEXTS], text[a:b] - start
            odds = np.bincount(own, scaled[code[a:b]], minlength=len(clean)) + weight[-1]
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - clean
            slope += np.append(np.bincount(code[a:b], error[own], minlength=len(kept)) * scale, error.sum())
        slope /= len(label)
        slope[:-1] += penalty * weight[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[kept] = weight[:-1] * scale
    return TextModel(weights, float(weight[-1]))


def best_limit(odds: np.ndarray, label: np.ndarray) -> float:
    """The log odds from which on documents are kept with the fewest wrong
    verdicts; of equally good limits, the one nearest to even odds."""
    order = np.argsort(odds)
    odds, label = odds[order], label[order]
    limits = np.append((odds[1:] + odds[:-1]) / 2, 0.0)
    below = np.searchsorted(odds, limits)
    lost, passed = (np.append(0, np.cumsum(x)) for x in (label, 1 - label))
    wrong = lost[below] + passed[-1] - passed[below]
    return float(limits[np.lexsort([np.abs(limits), wrong])[0]])


def fit_with_odds(feature: np.ndarray, count: np.ndarray, label: np.ndarray, half: np.ndarray) -> tuple[TextModel, np.ndarray]:
    """A model of all texts, and the odds that each half of them gets from a
    model of the other half."""
    odds = np.zeros(len(label))
    for own in (half, ~half):
        inside = np.repeat(own, count)
        model = fit(feature[~inside], count[~own], label[~own])
        odds[own] = model.log_odds(np.repeat(np.arange(own.sum()), count[own]), feature[inside], own.sum())
    return fit(feature, count, label), odds


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[TextModel, TextModel, DataFrame]:
    """Fit the models of quality and of harmless language on at most ``rows``
    labelled documents, those with the lowest hashes of their ids.

    The model of harmless language has its limit.  That of quality gets it from
    the third result: source, lang, held-out text_odds and label (good) of the
    same documents.

    Labels with a null are left out.  Only features travel to the driver, not
    texts."""
    good, harmless = (F.col("quality") == 1).cast("int"), (F.col("toxic") == 0).cast("int")
    labels = labels.select("doc_id", good.alias("good"), harmless.alias("harmless"))
    labels = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "source", "lang", "text").join(F.broadcast(labels), "doc_id").select("source", "lang", "text", "good", "harmless")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, feature = text_features(part.column("text"))
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(1, part.num_rows))
            rows = [f.astype("<i4").tobytes() for f in np.split(feature[order], cuts)]
            yield part.drop_columns(["text"]).append_column("features", pa.array(rows, pa.binary()))

    found = sample.mapInArrow(gather, "source string, lang string, good int, harmless int, features binary").collect()
    found.sort(key=lambda r: (bytes(r.features), r.good, r.harmless, r.source or "", r.lang or ""))  # the order of tasks must not matter
    count = np.array([len(r.features) // 4 for r in found], np.int64)
    feature = np.frombuffer(b"".join(r.features for r in found), "<i4")
    half = np.array([zlib.crc32(r.features) % 2 == 0 for r in found], bool)  # equal texts stay together
    good, harmless = (np.array([r[name] for r in found], float) for name in ("good", "harmless"))
    quality, odds = fit_with_odds(feature, count, good, half)
    held_out = [(r.source, r.lang, float(x), r.good) for r, x in zip(found, odds)]
    held_out = docs.sparkSession.createDataFrame(held_out, "source string, lang string, text_odds double, good int")
    model, odds = fit_with_odds(feature, count, harmless, half)
    return quality, TextModel(model.weights, model.bias, best_limit(odds, harmless)), held_out


def text_odds(docs: DataFrame, quality: TextModel, harmless: TextModel) -> DataFrame:
    """Log odds of each text of ``docs`` (doc_id, source, lang, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = text_features(part.column("text"))
            part = part.drop_columns(["text"])
            for name, model in (("text_odds", quality), ("harmless_odds", harmless)):
                part = part.append_column(name, pa.array(model.log_odds(*found, part.num_rows)))
            yield part

    docs = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    return docs.mapInArrow(score, "doc_id long, source string, lang string, text_odds double, harmless_odds double")


def log_odds(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(0.999)), F.lit(0.001))
    return F.log(share / (1 - share))


def strength(groups: DataFrame, parent: Column) -> float:
    """With how many documents a parent counts: many if its groups are alike.

    Compares the spread of the group means around their parent with what chance
    alone would give (method of moments)."""
    mean = F.col("clean") / F.col("n")
    chance = parent * (1 - parent)
    row = groups.agg(
        F.sum(F.col("n") * (mean - parent) ** 2).alias("spread"), F.sum(chance).alias("chance"),
        F.sum(F.col("n") * chance).alias("weight"), F.sum("n").alias("n"),
    ).first()
    between = ((row.spread or 0.0) - (row.chance or 0.0)) / max(row.n or 0, 1)
    typical = (row.weight or 0.0) / max(row.n or 0, 1)
    return MAX_STRENGTH if between <= typical / MAX_STRENGTH else max(typical / between - 1, 1.0)


def group_shares(scored: DataFrame) -> DataFrame:
    """Expected share of good documents by source and language, and overall."""
    share = 1 / (1 + F.exp(-F.col("text_odds")))
    sections = saved(scored.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum(share).alias("clean")), "sections")
    total = sections.agg(F.sum("clean"), F.sum("n")).first()
    overall = F.lit(total[0] / total[1] if total[1] else 0.5)

    def posterior(parent: Column, weight: float) -> Column:
        return (F.col("clean") + weight * parent) / (F.col("n") + weight)

    sources = sections.groupBy("source").agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"))
    sources = sources.select("source", posterior(overall, strength(sources, overall)).alias("source_share"))
    sections = saved(join_group_facts(sections, saved(sources, "sources"), ["source"]), "sections")
    own = posterior(F.col("source_share"), strength(sections, F.col("source_share")))
    return sections.select("source", "lang", own.alias("group_share"), overall.alias("overall_share"))


def corrected_odds() -> Column:
    return F.col("text_odds") + log_odds(F.col("group_share")) - log_odds(F.col("overall_share"))


def quality_limit(held_out: DataFrame, shares: DataFrame) -> float:
    """The best limit for the corrected odds of the (at most TRAINING_ROWS)
    labelled documents, each judged by a model that has not seen it."""
    rows = join_group_facts(held_out, shares, ["source", "lang"]).select(corrected_odds().alias("odds"), "good").collect()
    return best_limit(np.array([r.odds for r in rows], float), np.array([r.good for r in rows], float))


def judge(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, source, lang, text_odds, group_share, p_clean, p_toxic and kept.

    p_clean is the probability of a text that is good and not toxic.  Takes
    doc_id, source, lang and text; other columns are ignored.  A null text is
    judged as an empty one; null sources and languages are groups of their own.
    Without labels every document gets even odds and is kept."""
    quality, harmless, held_out = train(docs, labels, rows)
    scored = saved(text_odds(docs, quality, harmless), "text-odds")
    shares = saved(group_shares(scored), "group-shares")
    judged, odds = join_group_facts(scored, shares, ["source", "lang"]), corrected_odds()
    p_toxic = 1 / (1 + F.exp("harmless_odds"))
    judged = judged.withColumn("p_clean", (1 - p_toxic) / (1 + F.exp(-odds))).withColumn("p_toxic", p_toxic)
    judged = judged.withColumn("kept", (odds >= quality_limit(held_out, shares)) & (F.col("harmless_odds") >= harmless.limit))
    return judged.drop("overall_share", "harmless_odds")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts over the whole ``documents`` table."""
    return judge(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
