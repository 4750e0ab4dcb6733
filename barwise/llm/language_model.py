"""Score texts with a bigram model learned from the corpus itself.

The model is a weighted automaton.  A state is the last word read; an arc reads
a word that followed it in training; a failure arc leads from every state to
the one that knows single words only.  The whole automaton grows with the
corpus, so no task holds it: texts are kept in slices of some MB, and each slice
gets the states and arcs that its own texts can use.  For that, slices send
their distinct words and pairs as packed numbers to buckets of bounded size,
which count them over all slices and answer each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import documents, saved
from barwise.llm.words import hash_runs, hash_words, ragged, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = np.uint64(0x656E64)  # the token after each text's last word
PAIR_WEIGHT = 0.4  # share of a word's probability that its predecessor decides
BUCKET_TOKENS = 4_000_000
PIECE_TOKENS = 1024  # tokens that one walk reads
SLICES = "slice long, doc_ids array<long>, held_out array<boolean>, first array<int>, train_tokens long, n_words int, words binary, codes binary"
REQUESTS = "bucket int, slice long, n int, keys binary, counts binary"
ANSWERS = "bucket int, slice long, n int, totals binary, once long, twice long, known long"


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind)[:, 0]


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def token_slices(docs: DataFrame, held_out: Column) -> DataFrame:
    """Write the texts as numbers of the distinct words of their slice."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            tokens = np.insert(hash_words(words), words.first[1:], END)
            first = words.first + np.arange(len(words.first))
            distinct, codes = np.unique(tokens, return_inverse=True)
            held = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_pylist([{
                "slice": number, "doc_ids": part.column("doc_id").to_pylist(), "held_out": held.tolist(),
                "first": first.tolist(), "train_tokens": int(np.diff(first)[~held].sum()), "n_words": len(distinct),
                "words": pack_sorted(distinct), "codes": pack(codes.astype(np.int32)),
            }], schema=ARROW_SLICES)
            number += 1

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return saved(docs.mapInArrow(encode, SLICES), "token-slices")


ARROW_SLICES = pa.schema([
    ("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("first", pa.list_(pa.int32())),
    ("train_tokens", pa.int64()), ("n_words", pa.int32()), ("words", pa.binary()), ("codes", pa.binary()),
])


class Slice:
    """The tokens of a slice and its distinct words and pairs of words."""

    def __init__(self, row: dict):
        self.first = np.array(row["first"], np.int64)
        self.words = np.cumsum(unpack(row["words"], row["n_words"], np.uint64), dtype=np.uint64)
        self.codes = unpack(row["codes"], self.first[-1], np.int32)
        self.train = np.repeat(~np.array(row["held_out"], bool), np.diff(self.first))
        follows = np.ones(len(self.codes), dtype=bool)
        follows[self.first[:-1]] = False  # a text's first word follows none
        self.second = np.flatnonzero(follows)
        pair = hash_runs(self.words[self.codes], 2)[self.second - 1]
        self.pairs, self.at, self.pair = np.unique(pair, return_index=True, return_inverse=True)


def count_requests(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each word and pair occurs in training, cut by key range."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        part, rows = Slice(row), []
        counts = (
            np.bincount(part.codes[part.train], minlength=len(part.words)),
            np.bincount(part.pair[part.train[part.second]], minlength=len(part.pairs)),
        )
        for kind, (keys, count) in enumerate(zip((part.words, part.pairs), counts)):
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(keys) else []
            rows += [{
                "bucket": int(bucket[a]) + kind * buckets, "slice": row["slice"], "n": int(b - a),
                "keys": pack_sorted(keys[a:b]), "counts": pack(count[a:b].astype(np.int32)),
            } for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_REQUESTS)


ARROW_REQUESTS = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def count_totals(requests: pa.Table) -> pa.Table:
    """Answer the requests of one bucket with counts over all slices."""
    rows = requests.to_pylist()
    keys = np.concatenate([np.cumsum(unpack(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
    counts = np.concatenate([unpack(r["counts"], r["n"], np.int32) for r in rows])
    _, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, weights=counts).astype(np.int64)
    end = np.cumsum([r["n"] for r in rows])
    facts = [np.array([int(x.sum())] + [0] * (len(rows) - 1)) for x in (total == 1, total == 2, total > 0)]
    return pa.table({
        "bucket": requests["bucket"], "slice": requests["slice"], "n": requests["n"],
        "totals": pa.array([pack(total[which[e - r["n"] : e]]) for r, e in zip(rows, end)], pa.binary()),
        "once": facts[0], "twice": facts[1], "known": facts[2],
    })


def word_logs(count: np.ndarray, total: int, known: int, once: int, twice: int) -> np.ndarray:
    """log10 of each word's probability; what is taken off the known words'
    counts is the probability of all unknown ones together."""
    if not known:
        return np.zeros(len(count))
    less = (once + 1) / (once + 2 * twice + 2)
    return np.log10(np.where(count > 0, count - less, less * known) / total)


def walk(part: Slice, count: np.ndarray, pair_count: np.ndarray, single: np.ndarray) -> np.ndarray:
    """log10 probability of each text, read from left to right.

    All texts are walked side by side.  A long one is cut into pieces; as a
    state is the last word read, each piece knows where to start."""
    n = len(part.words)
    before, word = part.codes[part.second[part.at] - 1].astype(np.int64), part.codes[part.second[part.at]]
    seen = pair_count > 0
    before, word, arc = before[seen], word[seen], pair_count[seen]
    key, order = np.unique(before * n + word, return_index=True)
    arc = np.log10(PAIR_WEIGHT * arc / count[before] + (1 - PAIR_WEIGHT) * 10 ** single[word])[order]
    key, arc = np.append(key, -1), np.append(arc, 0.0)
    # State n knows single words only; words unknown in training lead there.
    state_after = np.where(count > 0, np.arange(n), n)
    failure = np.append(np.full(n, np.log10(1 - PAIR_WEIGHT)), 0.0)

    length = np.diff(part.first)
    pieces = -(-length // PIECE_TOKENS)
    text = np.repeat(np.arange(len(length)), pieces)
    start = part.first[text] + PIECE_TOKENS * ragged(np.zeros_like(pieces), pieces)
    size = np.minimum(part.first[text + 1] - start, PIECE_TOKENS)
    order = np.argsort(-size, kind="stable")
    text, start, size = text[order], start[order], size[order]
    state = np.where(start == part.first[text], n, state_after[part.codes[start - 1]])
    score = np.zeros(len(text))
    for step in range(size[0] if len(size) else 0):
        live = np.searchsorted(-size, -step)  # pieces longer than step come first
        state, read = state[:live], part.codes[start[:live] + step]
        wanted = state * n + read
        at = np.searchsorted(key[:-1], wanted)
        score[:live] += np.where(key[at] == wanted, arc[at], failure[state] + single[read])
        state = state_after[read]
    return np.bincount(text, weights=score, minlength=len(length))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those that are not ``held_out``.

    Takes doc_id and text; other columns are ignored.  Tokens are the words with
    A-Z lower-cased, then one end.  Returns doc_id, held_out, n_tokens, n_known
    (tokens that occur in training), train_tokens (tokens of all training
    texts), base_score (single words with half a count added) and score, both
    log10 probabilities.  Words unknown in training count as one word.  Null
    texts are empty, a null condition is false, and repeated rows are scored
    and learned each.  Words are told apart by 64-bit hashes."""
    parts = token_slices(docs, held_out)
    tokens, train = parts.agg(F.sum(F.element_at("first", -1).cast("long")), F.sum("train_tokens")).first()
    buckets = 1 + (tokens or 0) // BUCKET_TOKENS
    requests = parts.mapInArrow(lambda batches: count_requests(batches, buckets), REQUESTS)
    answers = saved(requests.groupBy("bucket").applyInArrow(count_totals, ANSWERS), "token-counts")
    facts = answers.where(F.col("bucket") < buckets).agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("known", "once", "twice")]).first()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part, found = Slice(row), ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
            for a in sorted(row["answers"], key=lambda a: a["bucket"]):
                found[a["bucket"] >= buckets].append(unpack(a["totals"], a["n"], np.int64))
            count, pair_count = map(np.concatenate, found)
            base = np.log10((count + 0.5) / (train + 0.5 * (facts[0] + 1)))
            start, known = part.first[:-1], count[part.codes] > 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(np.diff(part.first)),
                    pa.array(np.add.reduceat(known.astype(np.int64), start)), pa.array(np.full(len(start), train)),
                    pa.array(np.add.reduceat(base[part.codes], start)),
                    pa.array(walk(part, count, pair_count, word_logs(count, train, *facts))),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    answers = answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "n", "totals")).alias("answers"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.join(answers, "slice").mapInArrow(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; about a fifth of them, by a checksum of the
    doc_id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(documents(spark, root), held_out)
