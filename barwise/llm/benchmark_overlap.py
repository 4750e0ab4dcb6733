"""Find benchmark passages in a corpus through a positional inverted index.

The index is split by document: a segment holds some MB of text and lists, for
each term, the places where it occurs.  Segments are searched independently,
so neither building nor searching shuffles any text.  A phrase is looked up
from its rarest term in the segment; every further term cuts the list down.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import documents, saved
from barwise.llm.words import ALPHANUMERIC, Words, covered, ragged, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHRASE_WORDS = 10
NEAR_WORDS = 10  # how far beyond a phrase's length its words may be scattered
BLOCK_ITEMS = 20_000  # benchmark items that one search holds in memory
SEGMENTS = "segment long, doc_ids array<long>, first array<int>, terms binary, counts binary, steps binary"
HITS = "segment long, place int, start array<int>, end array<int>, items array<string>, near array<string>"


def encoded_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and for each word the place of its term."""
    length = words.end - words.start
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(length)]))
    letters = pa.py_buffer(words.data[ragged(words.start, length)])
    column = pa.Array.from_buffers(pa.large_binary(), len(length), [None, offsets, letters]).dictionary_encode()
    return column.dictionary, column.indices.to_numpy()


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional index of all words of ``docs`` (doc_id, text).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  A null text has none.  Other columns are ignored."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            terms, code = encoded_terms(words)
            place = np.argsort(code, kind="stable").astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([words.first], pa.list_(pa.int32())), pa.array([b" ".join(terms.to_pylist())]),
                    pa.array([np.bincount(code, minlength=len(terms)).astype("<i4").tobytes()]),
                    pa.array([np.diff(place, prepend=np.int32(0)).tobytes()]),  # steps compress well
                ],
                names=["segment", "doc_ids", "first", "terms", "counts", "steps"],
            )
            number += 1

    index = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, SEGMENTS)
    return saved(index, "word-index", compression="zstd")


class Phrases:
    """All windows of some benchmark items, as rows of term numbers."""

    def __init__(self, ids: list[str], texts: list[str | None], length: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.terms, code = encoded_terms(words)
        count = np.diff(words.first)
        windows = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
        self.item = np.repeat(np.arange(len(count)), windows)
        self.size = np.minimum(count, length)[self.item]
        start = ragged(words.first[:-1], windows)
        at = start[:, None] + np.arange(length)
        self.inside = np.arange(length) < self.size[:, None]
        self.code = np.where(self.inside, code[np.where(self.inside, at, 0)] if len(code) else 0, -1)
        self.ids = np.array(ids, dtype=object)


def find_phrases(terms: pa.Array, count: np.ndarray, place: np.ndarray, phrases: Phrases, near: int):
    """Exact matches (phrase, start) and phrases whose words all lie close by.

    ``place`` lists where each term occurs, term after term."""
    total = len(place) + 1
    known = pc.fill_null(pc.index_in(phrases.terms, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    code = np.where(phrases.inside, known[phrases.code] if len(known) else -1, -2)
    row = np.flatnonzero((code != -1).all(axis=1))
    code, size = code[row], phrases.size[row]
    begin = np.cumsum(count) - count
    frequency = np.where(code >= 0, count[np.maximum(code, 0)], total)
    order = np.argsort(frequency, axis=1, kind="stable")  # rarest term first
    rarest = np.take_along_axis(code, order[:, :1], 1)[:, 0]
    listed = ragged(begin[rarest], count[rarest])
    which = np.repeat(np.arange(len(row)), count[rarest])
    anchor = place[listed].astype(np.int64)
    key = np.repeat(np.arange(len(count)), count) * total + place  # sorted
    for rank in range(1, code.shape[1]):  # the next rarest term must lie near
        if not len(which):
            break
        term = code[which, order[which, rank]]
        reach = size[which] + near
        low = np.searchsorted(key, term * total + np.maximum(anchor - reach, 0))
        found = key[np.minimum(low, len(key) - 1)]
        close = (low < len(key)) & (found <= term * total + np.minimum(anchor + reach, total - 1)) | (term < 0)
        which, anchor = which[close], anchor[close]
    close_by = (row[which], anchor)
    start = anchor - order[which, 0]
    for offset in range(code.shape[1]):  # exact: each term at its own offset
        term = code[which, offset]
        wanted = term * total + start + offset
        low = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        exact = (term < 0) | ((key[low] == wanted) & (start >= 0)) if len(key) else np.zeros(0, bool)
        which, start = which[exact], start[exact]
    return row[which], start, close_by


def search_block(index: DataFrame, ids: list[str], texts: list[str | None], length: int, near: int) -> DataFrame:
    """Documents with matches of these items: one row per document."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(ids, texts, length)
        for batch in batches:
            for row in batch.to_pylist():
                terms = pa.array(row["terms"].split(b" ") if row["terms"] else [], pa.large_binary())
                count = np.frombuffer(row["counts"], "<i4").astype(np.int64)
                place = np.cumsum(np.frombuffer(row["steps"], "<i4"), dtype=np.int32)
                first = np.array(row["first"])
                if not len(place) or not len(phrases.code):
                    continue
                phrase, start, (near_phrase, anchor) = find_phrases(terms, count, place, phrases, near)
                end = start + phrases.size[phrase]
                doc = np.searchsorted(first, start, "right") - 1
                whole = end <= first[doc + 1]  # not across two documents
                phrase, start, end, doc = phrase[whole], start[whole], end[whole], doc[whole]
                near_doc = np.searchsorted(first, anchor, "right") - 1
                out = []
                for d in np.unique(np.concatenate([doc, near_doc])):
                    own, size = doc == d, int(first[d + 1] - first[d])
                    hit = np.flatnonzero(np.diff(covered(size, start[own] - first[d], end[own] - first[d]), prepend=False, append=False))
                    out.append({
                        "segment": row["segment"], "place": int(d), "start": hit[::2].tolist(), "end": hit[1::2].tolist(),
                        "items": list(set(phrases.ids[phrases.item[phrase[own]]])),
                        "near": list(set(phrases.ids[phrases.item[near_phrase[near_doc == d]]])),
                    })
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=ARROW_HITS)

    return index.mapInArrow(hits, HITS)


ARROW_HITS = pa.schema([
    ("segment", pa.int64()), ("place", pa.int32()), ("start", pa.list_(pa.int32())), ("end", pa.list_(pa.int32())),
    ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
])


def search(index: DataFrame, items: DataFrame, length: int = PHRASE_WORDS, near: int = NEAR_WORDS) -> DataFrame:
    """Look up every window of ``length`` words of ``items`` (item_id, text).

    An item of fewer words is one window; one without words has none.  Items
    without an id count as one item, null.  Returns one row per indexed document:
    doc_id, n_words, n_hit (words inside exact matches), items (ids of items
    with exact matches) and near_items (ids of items with a window whose words
    all occur close together, in any order).  Items are searched in blocks of
    bounded size against the whole index."""
    items = saved(items.select(F.col("item_id").cast("string"), "text"), "items")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = items.where(block == number).collect()  # about BLOCK_ITEMS items
        found.append(search_block(index, [r.item_id for r in rows], [r.text for r in rows], length, near))
    hits = reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip("start", "end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near_items"),
    )
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    total = F.aggregate(
        "spans", begin,
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["hit"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("hit"),
        ),
        lambda a: a["hit"],
    )
    hits = hits.select("segment", "place", total.cast("long").alias("n_hit"), "items", "near_items")
    docs = index.select("segment", "first", F.posexplode("doc_ids").alias("place", "doc_id"))
    n_words = (F.get("first", F.col("place") + 1) - F.get("first", "place")).cast("long")
    docs = docs.select("segment", "place", "doc_id", n_words.alias("n_words"))
    none = F.array().cast("array<string>")
    return docs.join(hits, ["segment", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def document_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the ``benchmark`` table."""
    found = search(build_index(documents(spark, root)), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
