"""Find documents whose word sequences are nearly the same.

Two documents are linked if the sets of their five-word runs have a Jaccard
similarity of 0.8 or more.  Exact copies are counted once and stand for each
other.  Every other document gets several MinHash labels; each label is a path
in a prefix tree.  Documents below one node are compared by sketch, and
whatever may be linked ends up in one group, where the run sets themselves are
compared, so the links are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import components
from barwise.llm.tables import BROADCAST_ROWS, documents, join_group_facts, saved
from barwise.llm.words import hash_runs, hash_words, mix, ragged, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_WORDS = 5
SIMILARITY = 0.8
TREES, LABEL = 16, 8  # trees, and values in each label
RECALL = 0.998
SKETCH_MARGIN = 0.12  # over three standard deviations of a sketch's estimate
NODE_ROWS = 4096  # documents of a node compared at once
BLOCK_ROWS = 512  # documents of a group compared at once


def prefix_length(similarity: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """The longest prefix to match: shortened from a whole label until a pair at
    the threshold shares a node of some tree with probability ``recall``."""
    length = label
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all five-word runs, the text each belongs to, a 64-bit digest
    of each text's words and their number.  A shorter text is one run."""
    words = split_words(texts)
    hashes, first = hash_words(words), words.first
    count = np.diff(first)
    keys = hash_runs(hashes, RUN_WORDS)
    runs = np.maximum(count - RUN_WORDS + 1, 0)
    text = np.repeat(np.arange(len(count)), runs)
    values = keys[ragged(first[:-1], runs)] if len(keys) else np.zeros(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(first[:-1], count).astype(np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mix(hashes + mix(place * factor)), dtype=np.uint64))
    digest = mix(total[first[1:]] - total[first[:-1]] + count.astype(np.uint64))
    short = np.flatnonzero((count > 0) & (runs == 0))
    order = np.argsort(np.append(text, short), kind="stable")
    return np.append(values, digest[short])[order], np.append(text, short)[order], digest, count


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, content (two digests), n_runs and MinHash sketch of each text
    with words: the values of all labels, one byte each, and the tree nodes."""
    depth = prefix_length(SIMILARITY, RECALL)
    factors = mix(np.arange(1, 2 * TREES * LABEL + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2) | 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, text, digest, count = word_runs(part.column("text"))
            some = np.flatnonzero(count)
            if not some.size:
                continue
            begin = np.searchsorted(text, some)
            low, high = runs.astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
            values = np.empty((len(some), TREES * LABEL), np.uint32)
            for i, (a, b) in enumerate(factors):
                values[:, i] = np.minimum.reduceat((low ^ b) * a ^ high, begin)
            node = np.zeros((len(some), TREES), np.uint64) + np.arange(TREES, dtype=np.uint64)
            for i in range(depth):
                node = mix(node + values.reshape(-1, TREES, LABEL)[:, :, i])
            spread = np.bitwise_xor.reduceat(mix(runs), begin)
            small = mix(values.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(some)), pa.array(digest[some].view(np.int64)), pa.array(spread.view(np.int64)),
                    pa.array(list(node.view(np.int64)), pa.list_(pa.int64())), pa.array([row.tobytes() for row in small], pa.binary()),
                ],
                names=["doc_id", "digest", "spread", "nodes", "sketch"],
            )

    return docs.mapInArrow(sketch, "doc_id long, digest long, spread long, nodes array<long>, sketch binary")


def similar_groups(sketch: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Split rows into groups linked by similar sketches: (a member, others)."""
    free = np.arange(len(sketch))
    while free.size:
        seed, free, group, at = free[0], free[1:], [], 0
        ahead = [seed]
        while at < len(ahead) and free.size:
            near = (sketch[free] == sketch[ahead[at]]).mean(axis=1) >= least
            ahead += free[near].tolist()
            free, at = free[~near], at + 1
        group = np.array(ahead[1:], np.int64)
        yield int(seed), group


def possible_links(signed: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all documents of a node with similar sketches.

    A node of over NODE_ROWS documents is dealt out in blocks of half as many,
    and every two blocks are compared like a node of their own."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(rows: pa.Table) -> pa.RecordBatch:
            node, docs = rows.column("node").to_numpy(), rows.column("doc_id").to_numpy()
            cuts = np.flatnonzero(np.diff(node)) + 1
            links = []
            for a, b in zip([0, *cuts], [*cuts, len(node)]):
                if b - a > 1:
                    sketch = b"".join(rows.column("sketch").slice(a, b - a).to_pylist())
                    own = docs[a:b]
                    for seed, group in similar_groups(np.frombuffer(sketch, np.uint8).reshape(b - a, -1), SIMILARITY - SKETCH_MARGIN):
                        links += [(int(own[seed]), int(d)) for d in own[group]]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:  # a node may go on in the next batch
            node = batch.column("node").to_numpy()
            last = int(np.searchsorted(node, node[-1])) if len(node) else 0
            if last:
                yield finish(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield finish(pa.Table.from_batches(held))

    large = signed.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > NODE_ROWS)
    large = saved(large.select("node", F.ceil(F.col("n") * 2 / NODE_ROWS).cast("int").alias("blocks")), "large-nodes")
    nodes = join_group_facts(signed.select(F.explode("nodes").alias("node"), "doc_id", "sketch"), large, ["node"])
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    pairs = F.transform(others, lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)))
    nodes = nodes.select(F.explode(F.coalesce(pairs, F.array("node"))).alias("node"), "doc_id", "sketch")
    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long").distinct()


def common_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two of the sets share."""
    size = [len(s) for s in sets]
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), size), often[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [start, start + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], code[a:b] - start] = 1
        out += member @ member.T
    return out


def exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the run sets of all documents of each group.

    ``groups`` has doc_id, component and copies.  Large groups are cut into
    blocks, and every two blocks are compared in a task of their own.  Returns
    (doc_id, other, links): the number of documents linked to doc_id within one
    comparison, or, with ``other``, a link that is needed to connect a class."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    groups = saved(groups.join(sizes, "component"), "groups")
    if groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        groups = F.broadcast(groups)
    members = docs.join(groups, "doc_id").select("doc_id", "text", "component", "copies", "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, text, *_ = word_runs(part.column("text"))
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            found = [np.unique(runs[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield part.drop_columns(["text"]).append_column("runs", pa.array(found, pa.binary()))

    members = members.mapInArrow(sets, "doc_id long, component long, copies long, blocks int, runs binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.withColumn("other", other)
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    members = members.select("component", *pair, "doc_id", "copies", "own", "runs")

    def compare(rows: list[dict]) -> list[dict]:
        runs = [np.frombuffer(r["runs"], np.uint64) for r in rows]
        size = np.array([len(r) for r in runs], np.float32)
        both = common_runs(runs)
        linked = both >= SIMILARITY * (size[:, None] + size - both) - 1e-3
        np.fill_diagonal(linked, False)
        if rows[0]["low"] != rows[0]["high"]:  # pairs inside a block are compared elsewhere
            own = np.array([r["own"] for r in rows])
            linked &= own[:, None] != own
        links = linked @ np.array([r["copies"] for r in rows])
        out = [{"doc_id": r["doc_id"], "other": None, "links": int(n)} for r, n in zip(rows, links)]
        free = np.ones(len(rows), bool)
        for seed in range(len(rows)):
            ahead = [seed] if free[seed] else []
            free[seed] = False
            while ahead:
                at = ahead.pop()
                near = np.flatnonzero(linked[at] & free)
                free[near] = False
                ahead += near.tolist()
                out += [{"doc_id": rows[at]["doc_id"], "other": rows[i]["doc_id"], "links": 0} for i in near]
        return out

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and any(held[0][k] != row[k] for k in ("component", "low", "high")):
                    out += compare(held)
                    held = []
                held.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=ARROW_LINKS)
            out = []
        if held:
            yield pa.RecordBatch.from_pylist(compare(held), schema=ARROW_LINKS)

    keys = ["component", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(blocks, "doc_id long, other long, links long")


ARROW_LINKS = pa.schema([("doc_id", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])


def near_copies(docs: DataFrame) -> DataFrame:
    """Class and number of links of each document: doc_id, class_id, n_links.

    ``docs`` has doc_id and text; other columns are ignored.  A class holds all
    documents connected by links; class_id is the least doc_id in it.  n_links
    counts the other documents linked to this one, copies included.  A document
    without words has no links.  Of rows that repeat a doc_id one counts; rows
    without a doc_id are left out."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = saved(sketches(docs).dropDuplicates(["doc_id"]), "sketches")
    content = ["digest", "spread"]
    first = saved(signed.groupBy(*content).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "contents")
    distinct = signed.join(first.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    edges = possible_links(distinct)
    groups = components(edges).select(F.col("node").alias("doc_id"), "component")
    groups = groups.join(first.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    found = saved(exact_links(docs, groups), "links")
    classes = components(found.where("other is not null").select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    facts = first.select(F.col("first"), "copies", *content)
    facts = facts.join(links.withColumnRenamed("doc_id", "first"), "first", "left")
    facts = facts.join(classes.select(F.col("node").alias("first"), "component"), "first", "left")
    facts = facts.select(
        *content, F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    shared = saved(facts.where("n_links > 0"), "classes")
    out = docs.select("doc_id").distinct().join(signed.select("doc_id", *content), "doc_id", "left")
    out = out.join(shared, content, "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy classes of the whole ``documents`` table."""
    return near_copies(documents(spark, root))
