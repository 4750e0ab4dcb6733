"""Remove passages that an earlier document already has.

A window is some consecutive words of one document.  Its anchor is the least
hash among its short word runs, so equal windows have equal anchors and meet
in one bucket.  Consecutive windows with one anchor travel as one piece of
text.  In its bucket, the windows of all pieces are sorted, which shows for
each the first document that has it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import documents, join_group_facts, saved
from barwise.llm.words import covered, hash_runs, hash_words, ragged, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 13
ANCHOR_WORDS = 3
BUCKETS_PER_PARTITION = 4
BUCKET_BYTES = 16 << 20  # of text, at most, as windows are dealt out evenly
PIECES = "bucket int, doc binary, mark binary, at binary, size binary, text binary"
ARROW_PIECES = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in ("doc", "mark", "at", "size", "text")]])


def window_hashes(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of every window, by the place of its first word."""
    anchor = hash_runs(hashes, ANCHOR_WORDS, 0xD6E8FEB86659FD93)
    reach, width = window - ANCHOR_WORDS + 1, 1
    while width < reach:  # least of ``width`` neighbours, doubled each time
        step = min(width, reach - width)
        anchor = np.minimum(anchor[:-step], anchor[step:]) if len(anchor) > step else anchor[:0]
        width += step
    return hash_runs(hashes, window), anchor


def seen_earlier(key: np.ndarray, anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id (of those given).

    Two windows count as equal if both of their independent hashes agree."""
    out = np.zeros(len(key), dtype=bool)
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    repeated = order[np.append(equal, False) | np.append(False, equal)]  # few, as a rule
    if repeated.size:
        order = repeated[np.lexsort((doc[repeated], anchor[repeated], key[repeated]))]
        new = np.append(True, (key[order[1:]] != key[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]]))
        first = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        out[order] = doc[order] > first
    return out


def runs(chosen: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of chosen places in which all the
    arrays ``same`` stay constant."""
    joined = chosen[1:] & chosen[:-1]
    for values in same:
        joined &= values[1:] == values[:-1]
    start = np.flatnonzero(chosen & ~np.append(False, joined)) if len(chosen) else np.zeros(0, np.int64)
    end = np.flatnonzero(chosen & ~np.append(joined, False)) if len(chosen) else start
    return start, end - start + 1


def frequent_anchors(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Anchors that alone would fill half a bucket or more.

    They only decide which way windows travel, not what is found.  A slice
    reports an anchor that starts at least 1 / (4 * buckets) of its pieces.  What
    slices leave out adds up to less than that share of all pieces, so an anchor
    with twice the share is always found; there are at most ``4 * buckets``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, anchor = window_hashes(hash_words(split_words(part.column("text"))), window)
            start, _ = runs(np.ones(len(anchor), bool), anchor)
            value, n = np.unique(anchor[start], return_counts=True)
            often = n >= max(2, len(start) / (4 * buckets))
            value, n = np.append(value[often], np.uint64(0)), np.append(n[often], len(start))
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    counts = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = saved(counts, "anchors")
    total = counts.where("anchor = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]  # 0 counts all pieces
    found = counts.where((F.col("anchor") != 0) & (F.col("n") > max(total / (4 * buckets), 20))).collect()
    return np.sort(np.array([r.anchor for r in found], np.int64).view(np.uint64))


def marks(values: np.ndarray) -> bytes | None:
    """Marks of rows that share their id with another; mostly there are none."""
    return values.tobytes() if values.any() else None


def pack_pieces(docs: DataFrame, window: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Send every window to its bucket, many in one piece of text.

    A window that an earlier document of the same slice also has is decided at
    once: it is passed on as a place only, without text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches)):
            words = split_words(part.column("text"))
            doc, mark = part.column("doc_id").to_numpy(), part.column("mark").to_numpy()
            text, first = words.text, words.first
            key, anchor = window_hashes(hash_words(words), window)
            n = len(key)
            if not n:
                continue
            whole = text[:n] == text[window - 1 :]
            place, owner = np.flatnonzero(whole), doc[text[:n]]
            known = np.zeros(n, dtype=bool)
            known[place] = seen_earlier(key[place], anchor[place], owner[place])
            start, size = runs(known, text[:n])
            rows = [{
                "bucket": (task * 31 + number) % buckets, "doc": owner[start].tobytes(), "mark": marks(mark[text[start]]),
                "at": (start - first[text[start]]).astype("<i4").tobytes(), "size": size.astype("<i4").tobytes(),
            }]
            route = anchor
            if len(frequent):
                slot = np.minimum(np.searchsorted(frequent, anchor), len(frequent) - 1)
                route = np.where(frequent[slot] == anchor, key, anchor)
            start, size = runs(whole & ~known, route, text[:n])
            bucket = (route[start] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            start, size, bucket = start[order], size[order], bucket[order]
            begin = words.start[start]
            length = words.end[start + size + window - 2] - begin
            letters = np.append(words.data, np.uint8(32))[ragged(begin, length + 1)]
            letters[np.cumsum(length + 1) - 1] = 32
            edge = np.append(0, np.cumsum(length + 1))
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
            for a, b in zip(cuts, cuts[1:]):
                rows.append({
                    "bucket": int(bucket[a]), "doc": owner[start[a:b]].tobytes(), "mark": marks(mark[text[start[a:b]]]),
                    "at": (start[a:b] - first[text[start[a:b]]]).astype("<i4").tobytes(),
                    "size": size[a:b].astype("<i4").tobytes(),
                    "text": pa.compress(letters[edge[a] : edge[b]].tobytes(), "zstd", asbytes=True),
                })
                rows[-1]["text"] = int(edge[b] - edge[a]).to_bytes(8, "little") + rows[-1]["text"]
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_PIECES)

    return docs.mapInArrow(pack, PIECES)


def repeated_places(pieces: DataFrame, window: int) -> DataFrame:
    """Runs of words (doc_id, mark, start, end) that an earlier document also has."""

    def places(rows: list[dict], piece: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        doc = np.frombuffer(b"".join(r["doc"] for r in rows), "<i8")
        mark = np.frombuffer(b"".join(r["mark"] or bytes(len(r["doc"])) for r in rows), "<i8")
        end = (at + size + (window - 1)).astype(np.int32)
        columns = (doc[piece], mark[piece], at.astype(np.int32), end)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "mark", "start", "end"])

    def search(rows: list[dict]) -> pa.RecordBatch:
        doc, at, size = (
            np.frombuffer(b"".join(r[k] for r in rows), kind) for k, kind in (("doc", "<i8"), ("at", "<i4"), ("size", "<i4"))
        )
        letters = b"".join(
            pa.decompress(r["text"][8:], int.from_bytes(r["text"][:8], "little"), "zstd", asbytes=True) for r in rows
        )
        words = split_words(pa.array([letters], pa.binary()).cast(pa.large_binary()).cast(pa.large_string()))
        key, anchor = window_hashes(hash_words(words), window)
        first = np.cumsum(size + window - 1) - (size + window - 1)
        start = ragged(first, size)
        piece = np.repeat(np.arange(len(size)), size)
        found = seen_earlier(key[start], anchor[start], doc[piece])
        begin, length = runs(found, piece)
        own = piece[begin]
        offset = begin - (np.cumsum(size) - size)[own]
        return places(rows, own, at[own] + offset, length)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["text"] is None:
                    at, size = (np.frombuffer(row[k], "<i4") for k in ("at", "size"))
                    yield places([row], np.arange(len(at)), at, size)
                    continue
                if held and held[0]["bucket"] != row["bucket"]:
                    yield search(held)
                    held = []
                held.append(row)
        if held:
            yield search(held)

    dealt = pieces.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(buckets, "doc_id long, mark long, start int, end int")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by a window that a smaller doc_id also has.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n_words,
    n_removed and ``kept``, the words left, joined by one space.  Windows are
    judged on the input.  Null texts have no words.  Repeated rows of one id do
    not remove each other; rows without an id neither lose words nor count as
    earlier documents."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
    ids = saved(ids, "ids")
    size = ids.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # Rows that share an id are told apart by their texts.
    docs = join_group_facts(docs, ids.where("rows > 1").select("doc_id", "rows"), ["doc_id"])
    mark = F.when(F.col("rows").isNotNull(), F.xxhash64("text")).otherwise(0)
    docs = docs.select("doc_id", "text", mark.alias("mark"))
    named = docs.where("doc_id is not null")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(BUCKETS_PER_PARTITION * partitions, 1 + size // BUCKET_BYTES)
    frequent = frequent_anchors(named, window, buckets)
    found = repeated_places(pack_pieces(named, window, buckets, frequent), window)
    found = found.groupBy("doc_id", "mark").agg(F.collect_list("start").alias("start"), F.collect_list("end").alias("end"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = part.to_pydict()
            total, kept = [], []
            for text, start, end in zip(rows["text"], rows["start"], rows["end"]):
                words = (text or "").encode().split()  # splits at \x20 and \x09-\x0D
                total.append(len(words))
                if start:
                    gone = covered(len(words), np.array(start), np.array(end))
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept.append(words)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows["doc_id"], pa.int64()), pa.array(total, pa.int64()),
                    pa.array([n - len(k) for n, k in zip(total, kept)], pa.int64()),
                    pa.array([b" ".join(k) for k in kept]).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    schema = "doc_id long, n_words long, n_removed long, kept string"
    return docs.join(found, ["doc_id", "mark"], "left").mapInArrow(keep, schema)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = without_repeats(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
