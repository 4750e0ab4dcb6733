"""Hard negatives: rows of another label that score almost as high as a match.

Scores are exact inner products of whole numbers.  Vectors are multiplied
modulo several small primes in float32, where every sum is exact, and the
residues are put together to the signed score.  Anchors and rows are dealt into
blocks, and every block of anchors meets every block of rows in a task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwise.llm.tables import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Odd primes below 256, largest first: centred residues are at most 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_TERMS = 1024  # so many products of residues add up exactly in float32
LARGEST_SCORE = 2.0**56
ANCHOR_BLOCK, ROW_BLOCK = 8192, 2048
ANCHOR_STRIP = 256  # anchors scored at once
NONE = np.iinfo(np.int64).min


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, from -(p-1)/2 to (p-1)/2; twice, as x / p is rounded."""
    x = x - np.float32(p) * np.rint(x / np.float32(p))
    return x - np.float32(p) * np.rint(x / np.float32(p))


def product_modulo(a: np.ndarray, b: np.ndarray, p: int) -> np.ndarray:
    """Centred residues of all inner products of rows of ``a`` and ``b``."""
    a, b = (centred(np.fmod(m, p).astype(np.float32), p) for m in (a, b))
    out = np.zeros((len(a), len(b)), np.float32)
    for i in range(0, a.shape[1], EXACT_TERMS):
        out = centred(out + centred(a[:, i : i + EXACT_TERMS] @ b[:, i : i + EXACT_TERMS].T, p), p)
    return out


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the whole-numbered rows of ``a`` and ``b``.

    Takes as many primes as the longest vectors need.  The residues become
    digits of a number whose places are worth 1, p1, p1*p2 and so on."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0.0)) for m in (a, b)]
    bound = longest[0] * longest[1] * (1 + 1e-9) + 1
    if bound >= LARGEST_SCORE:
        raise ValueError("vectors are too long to be scored exactly in 64 bits")
    total, worth, digits = np.zeros((len(a), len(b)), np.int64), 1, []
    for p in PRIMES:
        digit = product_modulo(a, b, p)
        for earlier, value in digits:
            digit = digit - earlier * np.float32((value + p // 2) % p - p // 2)
        inverse = (pow(worth, -1, p) + p // 2) % p - p // 2
        digit = centred(centred(digit, p) * np.float32(inverse), p)
        total += digit.astype(np.int64) * worth
        digits.append((digit, worth))
        worth *= p
        if worth > 2 * bound:
            break
    return total


def whole_vectors(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Rows of floor(scale * x); shorter vectors are filled up with zeros."""
    length = pc.list_value_length(column).to_numpy().astype(np.int64)
    out = np.zeros((len(column), width))
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(np.arange(len(column)), length), place] = np.floor(
        scale * pc.list_flatten(column).to_numpy().astype(np.float64)
    )
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, column, score) of the ``k`` highest allowed scores of each line;
    of equal ones the first."""
    left, lines, found = np.where(allowed, scores, NONE), np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(axis=1)
        value = left[lines, at]
        left[lines, at] = NONE
        some = value > NONE
        found.append((lines[some], at[some], value[some]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def score_blocks(anchors: DataFrame, rows: DataFrame, scale: int, pick: Callable, schema: str) -> DataFrame:
    """Score every anchor against every row, block by block.

    ``pick`` gets some anchors, all rows of the block in order of vec_id, and
    their scores, and returns what is worth keeping of them."""
    blocks = [max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        names = ["anchor_block", "row_block"]
        # Both sides come from one table; a cogroup needs columns of their own.
        df = df.select(*[F.col(c).alias(c) for c in df.columns])
        return df.withColumn(names[own], block).withColumn(names[1 - own], every).groupBy(*names)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (left, right))
        b = whole_vectors(right["embedding"], scale, width)
        found = []
        for i in range(0, len(left), ANCHOR_STRIP):
            strip = left.slice(i, ANCHOR_STRIP)
            if len(right):
                found.append(pick(strip, right, exact_scores(whole_vectors(strip["embedding"], scale, width), b)))
        return pa.concat_tables(found) if found else empty

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(search, schema)


def first_rows(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    band: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """The best rows of other labels for each anchor and positive.

    Takes vec_id, label and embedding; other columns are ignored.  ``is_anchor``
    is a condition on vec_id.  A component x counts as floor(scale * x), and a
    score is the inner product with the anchor; equal scores go by vec_id.  An
    anchor's positives are its best ``positives`` other rows of its label.  Its
    negatives score within ``band`` percent of the positive; the best
    ``negatives`` of them are returned.

    Rows with a null in vec_id, label or vector or with a component that is not
    finite take no part.  Of rows with one vec_id the least (label, vector)
    counts.  Missing components of shorter vectors are 0.  An anchor without
    positives or without negatives in the band gives no rows.  Vectors so long
    that scores could exceed 2**56 raise an error."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").dropna().where(~broken)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = saved(rows, "vectors")
    anchors = rows.where(is_anchor)

    def same_label(some: pa.Table, block: pa.Table) -> np.ndarray:
        codes = pa.chunked_array([*some["label"].chunks, *block["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        return codes[: len(some), None] == codes[None, len(some) :]

    def pick_positives(some: pa.Table, block: pa.Table, scores: np.ndarray) -> pa.Table:
        own, other = some["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        line, at, score = best(scores, same_label(some, block) & (own[:, None] != other), positives)
        return pa.table({"anchor_id": own[line], "positive_id": other[at], "positive_score": score})

    def pick_negatives(some: pa.Table, block: pa.Table, scores: np.ndarray) -> pa.Table:
        own, other, differs = some["vec_id"].to_numpy(), block["vec_id"].to_numpy(), ~same_label(some, block)
        matches, found = some["matches"].to_pylist(), []
        for i in range(positives):
            line = np.array([k for k, m in enumerate(matches) if len(m) > i], np.int64)
            match, top = (np.array([matches[k][i][name] for k in line], np.int64) for name in ("id", "score"))
            near = scores[line]
            inside = (near >= -(-band[0] * top // 100)[:, None]) & (near <= (band[1] * top // 100)[:, None])
            k, at, score = best(near, inside & differs[line], negatives)
            found.append(pa.table({
                "anchor_id": own[line][k], "positive_id": match[k], "positive_score": top[k],
                "negative_id": other[at], "negative_score": score,
            }))
        return pa.concat_tables(found)

    schema = "anchor_id long, positive_id long, positive_score long"
    matched = first_rows(score_blocks(anchors, rows, scale, pick_positives, schema), ["anchor_id"], "positive_score", "positive_id", positives)
    match = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    matched = matched.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(match).alias("matches"))
    anchors = saved(anchors.join(matched, "vec_id"), "anchors")
    schema += ", negative_id long, negative_score long"
    found = score_blocks(anchors, rows, scale, pick_negatives, schema)
    found = first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
