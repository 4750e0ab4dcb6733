"""Token-ID files: bit-packed ids in blocks, written in document order.

The output is a Parquet table of blocks.  A block holds whole documents and
packs every id into the fewest bits that the vocabulary needs, so id ``i`` of
a block starts at bit ``i * width``: any range of ids can be unpacked without
reading what precedes it.  ``shard`` and ``first_token`` order the blocks and
give the place of each in the stream of all ids.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import documents, join_group_facts, saved
from barwise.llm.words import Words, ragged, slices, split_words
from barwise.session import new_output_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TOKENS = 1 << 16
KNOWN_WORDS = 500_000  # words whose ids a task remembers
LEARNED_AT_ONCE = 5_000
WORDS_PER_LINE = 200  # plain words that the tokenizer gets as one text
MARK = np.array([chr(b) in ".,;:!?#$%&*" for b in range(256)])
ASCII_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# U+00C0 to U+00FF are letters (first byte C3), but for two signs.
WESTERN_LETTER = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])
BLOCKS = (
    "shard int, first_token long, n_tokens int, width int, "
    "doc_ids array<long>, doc_tokens array<int>, ids binary"
)
INDEX = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, lowest bit first."""
    groups = -(-len(ids) // 64)
    lanes = np.zeros((groups, 64), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((groups, width), "<u8")
    for lane in range(64):  # 64 ids fill exactly ``width`` 64-bit numbers
        at, shift = divmod(lane * width, 64)
        out[:, at] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            out[:, at + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return out.tobytes()[: -(-len(ids) * width // 8)]


def unpack(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed block."""
    first, last = start * width // 8, -(-(start + count) * width // 8)
    part = np.zeros(last - first + 16, np.uint8)
    part[: last - first] = np.frombuffer(data, np.uint8, last - first, first)
    bit = np.arange(start, start + count, dtype=np.int64) * width - first * 8
    eight = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
    mask = np.uint64((1 << width) - 1)
    return ((eight[bit >> 3] >> (bit & 7).astype(np.uint64)) & mask).astype(np.uint32)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    Exact for tokenizers that join no characters across white space, nor a
    letter or digit with the marks that end its word.  If the vocabulary tells
    where words end, words of letters are encoded many at a time."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for words of letters only."""
        lines = [" ".join(words[i : i + WORDS_PER_LINE]) for i in range(0, len(words), WORDS_PER_LINE)]
        ids, _ = self.encode(lines)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # some word was split, or none has an end
            return self.encode(words)
        return ids, np.diff(ends, prepend=0)

    def learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        plain = [w.lower().isalpha() for w in texts] if self.ends_word.any() else [False] * len(texts)
        ids, size = [self.ids], [self.size]
        for encode, kind in ((self.encode_plain, True), (self.encode, False)):
            own = [i for i, p in enumerate(plain) if p == kind]
            for start in range(0, len(own), LEARNED_AT_ONCE):  # encodings are large objects
                part = own[start : start + LEARNED_AT_ONCE]
                found, sizes = encode([texts[i] for i in part])
                self.known.update(zip([words[i] for i in part], range(len(self.known), len(self.known) + len(part))))
                ids.append(found)
                size.append(sizes)
        self.ids, self.size = np.concatenate(ids), np.concatenate(size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each text has."""
        words = split_words(texts)
        cut = word_ends(words)
        tail = cut < words.end
        # Cut words count as two: the word itself and the marks after it.
        begin = np.insert(words.start, np.flatnonzero(tail) + 1, cut[tail])
        length = np.insert(cut, np.flatnonzero(tail) + 1, words.end[tail]) - begin
        first = words.first + np.append(0, np.cumsum(tail))[words.first]
        offsets = np.append(0, np.cumsum(length))
        letters = words.data[ragged(begin, length)]
        column = pa.Array.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        ).dictionary_encode()
        distinct = column.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.known])
        code = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[column.indices.to_numpy()]
        out = self.ids[ragged((np.cumsum(self.size) - self.size)[code], self.size[code])]
        return out, np.diff(np.append(0, np.cumsum(self.size[code]))[first])


def word_ends(words: Words) -> np.ndarray:
    """Where the marks at the end of each word begin, if they follow a letter or
    digit of ASCII or a Western European letter; else the end of the word."""
    end = words.end.copy()
    live = np.arange(len(end))
    while live.size:
        live = live[(end[live] > words.start[live]) & MARK[words.data[end[live] - 1]]]
        end[live] -= 1
    if not len(end):
        return end
    last, before = words.data[end - 1], words.data[end - 2]
    western = (end > words.start + 1) & (before == 0xC3) & WESTERN_LETTER[last]
    return np.where((end > words.start) & (ASCII_ALPHANUMERIC[last] | western), end, words.end)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, vocabulary: int | None = None
) -> None:
    """Encode ``docs`` (doc_id, text) and write blocks in ascending doc_id order.

    Every document is followed by ``end_id``; a null or empty text has only
    that.  Rows that share a doc_id follow each other, in the order of their
    texts' hashes; rows without a doc_id come first.  Other columns are
    ignored; an empty table gives an empty file set."""
    from tokenizers import Tokenizer

    tokenizer_json = Path(tokenizer_file).read_text()
    size = vocabulary or Tokenizer.from_str(tokenizer_json).get_vocab_size()
    width = max(1, int(max(size - 1, end_id)).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, written = WordEncoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for part in slices(batches):
            ids, counts = encode(part.column("text"))
            ends = np.cumsum(counts + 1)
            stream = np.full(int(ends[-1]), end_id, np.uint32)
            stream[ragged(ends - counts - 1, counts)] = ids
            # A block ends with the document that reaches its size.
            cuts = np.flatnonzero(np.diff(np.concatenate([[0], ends // BLOCK_TOKENS]))) + 1
            cuts = sorted({0, *cuts.tolist(), len(counts)})
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                start, end = int(ends[a - 1]) if a else 0, int(ends[b - 1])
                rows.append({
                    "shard": shard, "first_token": written + start, "n_tokens": end - start, "width": width,
                    "doc_ids": part.column("doc_id")[a:b].to_pylist(), "doc_tokens": (counts[a:b] + 1).tolist(),
                    "ids": pack(stream[start:end], width),
                })
            written += len(stream)
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_BLOCKS)

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


ARROW_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int32()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("ids", pa.binary()),
])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: the number of ids before
    it, its number of ids and their checksum, from the unpacked blocks."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = totals.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ids"], row["width"], 0, row["n_tokens"]).astype("<u4")
                count = np.array(row["doc_tokens"], np.int64)
                end = np.cumsum(count)
                crc = [zlib.crc32(ids[e - n : e]) for n, e in zip(count, end)]
                start = end - count + row["shard_start"] + row["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(count), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return join_group_facts(blocks, saved(starts, "shard-starts"), ["shard"]).mapInArrow(index, INDEX)


def token_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and index them."""
    path = new_output_path(docs.sparkSession, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, tokenizer_file, path)
    return read_token_index(docs.sparkSession, path)


def document_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back and checksummed."""
    return token_index(documents(spark, root))
