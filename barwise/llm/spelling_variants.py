"""Group words that are one edit apart with the most frequent spelling.

Words of about one length that begin alike, or end alike, meet in a partition.
The partition's words after the common part form a minimal acceptor, and its
composition with a one-edit transducer and itself accepts the near pairs.
Either half of a word survives an edit in the other one, so no pair is missed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import join_group_facts, saved
from barwise.llm.words import latin_letters, ragged, slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_WORDS = 100_000  # larger partitions are compared block by block
COPYING, EDITED, INSERTED = range(3)


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z lower-cased, of at least
    ``min_length`` code points and ``min_count`` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), latin_letters, lower=True)
            letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # not the later bytes of a character
            long = letters[words.end] - letters[words.start] >= min_length
            start, length = words.start[long], (words.end - words.start)[long]
            offsets = pa.py_buffer(np.append(0, np.cumsum(length)))
            column = pa.Array.from_buffers(pa.large_binary(), len(start), [None, offsets, pa.py_buffer(words.data[ragged(start, length)])])
            found = column.value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.large_string()).cast(pa.string()), found.field("counts")], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton of sorted, different words.

    ``arcs`` maps a state's symbols to next states, ``ends`` tells whether a
    word may end there, and ``size`` counts the words from there on, which
    gives every word its number in the sorted list."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.ends: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        open_arcs: list[dict[str, int]] = [{}]
        open_ends, last = [False], ""

        def close(depth: int) -> int:
            """Share or add the states below ``depth``; they can't change now."""
            state = -1
            while len(open_arcs) > depth:
                arcs, end = open_arcs.pop(), open_ends.pop()
                key = (end, *arcs.items())
                state = known.get(key, -1)
                if state < 0:
                    state = known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.ends.append(end)
                    self.size.append(end + sum(self.size[s] for s in arcs.values()))
                if open_arcs:
                    open_arcs[-1][last[len(open_arcs) - 1]] = state
            return state

        for word in words:
            common = 0
            for x, y in zip(word, last):
                if x != y:
                    break
                common += 1
            close(common + 1)
            open_arcs += [{} for _ in word[common:]]
            open_ends += [False] * (len(word) - common)
            open_ends[-1], last = True, word
        self.first = close(0)

    def steps(self, state: int) -> Iterator[tuple[str, int, int]]:
        """(symbol, next state, words that come before those behind the arc)."""
        skipped = int(self.ends[state])
        for symbol, target in self.arcs[state].items():
            yield symbol, target, skipped
            skipped += self.size[target]


def one_edit_apart(left: Acceptor, right: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of words that the composition of ``left``, one edit and ``right``
    accepts: a greater symbol in place of another, or one more symbol.

    A symbol inserted into a run of equal ones counts as the run's last, so that
    every pair is found once."""
    todo = [(COPYING, "", left.first, right.first, 0, 0)]
    while todo:
        mode, inserted, p, q, i, j = todo.pop()
        if mode == EDITED and left is right and p == q:
            yield from ((i + k, j + k) for k in range(left.size[p]))
            continue
        if mode != COPYING and left.ends[p] and right.ends[q]:
            yield i, j
        after = {symbol: (target, j + skipped) for symbol, target, skipped in right.steps(q)}
        for x, to, skipped in left.steps(p):
            if x in after and not (mode == INSERTED and x == inserted):
                todo.append((COPYING if mode == COPYING else EDITED, "", to, after[x][0], i + skipped, after[x][1]))
            if mode == COPYING:
                todo += [(EDITED, "", to, target, i + skipped, at) for y, (target, at) in after.items() if x < y]
        if mode == COPYING:
            todo += [(INSERTED, y, p, target, i, at) for y, (target, at) in after.items()]


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, n, other, other_n), both ways, for words one edit apart."""
    length, backwards = F.length("word"), F.reverse("word")
    starts = []
    for shorter in (length - 1, length):  # the shorter word's length
        half = F.floor(shorter / 2).cast("int")
        for reverse, text, common in ((False, F.col("word"), half), (True, backwards, shorter - half)):
            starts.append(F.struct(
                shorter.alias("shorter"), F.lit(reverse).alias("reverse"),
                F.substring(text, F.lit(1), common).alias("start"), F.substring(text, common + 1, length).alias("rest"),
            ))
    key = ["shorter", "reverse", "start"]
    rows = words.select("word", "n", F.explode(F.array(*starts)).alias("_")).where(F.col("_.shorter") >= min_length)
    rows = rows.select("n", "_.*")
    large = saved(rows.groupBy(*key).agg(F.count("*").alias("total")).where(F.col("total") > PARTITION_WORDS), "large-partitions")
    rows = join_group_facts(rows, large, key)
    blocks = F.coalesce(F.ceil(F.col("total") / PARTITION_WORDS), F.lit(1)).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("rest"), blocks).cast("int"))
    every = F.sequence(F.lit(0), blocks - 1)
    cells = F.concat(
        F.transform(every, lambda x: F.struct(F.col("own").alias("a"), x.alias("b"), F.lit(True).alias("left"), (x == F.col("own")).alias("right"))),
        F.transform(F.filter(every, lambda x: x != F.col("own")), lambda x: F.struct(x.alias("a"), F.col("own").alias("b"), F.lit(False).alias("left"), F.lit(True).alias("right"))),
    )
    rows = rows.select("n", *key, "rest", F.explode(cells).alias("_")).select(
        F.concat_ws(" ", "shorter", "reverse", "_.a", "_.b", "start").alias("partition"), "rest", "n", "_.left", "_.right"
    )

    def search(part: pa.Table) -> list[tuple[str, int, str, int]]:
        shorter, reverse, _, _, start = part["partition"][0].as_py().split(" ")
        rests, counts = part["rest"].to_pylist(), part["n"].to_pylist()
        sides = [np.flatnonzero(part[side].to_numpy()).tolist() for side in ("left", "right")]
        left = right = Acceptor([rests[i] for i in sides[0]])
        if sides[0] != sides[1]:
            right = Acceptor([rests[i] for i in sides[1]])
        short, found = int(shorter) - len(start), []
        for i, j in one_edit_apart(left, right) if sides[0] and sides[1] else ():
            i, j = sides[0][i], sides[1][j]
            a, b = rests[i], rests[j]
            # Pairs of longer words, and those that also begin alike, are found elsewhere.
            if len(a) == short and not (reverse == "true" and b[1:] == a):
                a, b = start + a, start + b
                found.append((a[::-1], counts[i], b[::-1], counts[j]) if reverse == "true" else (a, counts[i], b, counts[j]))
        return found

    def partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):  # None: the end
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            if held is None or not len(held):
                continue
            names = held["partition"]
            cuts = np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy()) + 1 if len(held) > 1 else np.zeros(0, np.int64)
            edges = [0, *cuts.tolist(), *([len(held)] if batch is None else [])]
            found = [pair for a, b in zip(edges, edges[1:]) if b - a > 1 for pair in search(held.slice(a, b - a))]
            held = held.slice(edges[-1])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["word", "n", "other", "other_n"])

    dealt = rows.repartition("partition").sortWithinPartitions("partition", "rest")
    pairs = dealt.mapInArrow(partitions, "word string, n long, other string, other_n long")
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(both).alias("_")).select("_.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow each word's form to the last one.

    Every round doubles the distance; a form is many times as frequent as its
    word, so chains are short."""
    roots = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``docs`` (text) with the spelling it is likely meant for.

    Words are runs of letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased,
    of at least ``min_length`` code points and ``min_count`` occurrences.  Two are
    near if one code point is inserted, deleted or replaced.  Returns word, form
    (the most frequent near word, by code points of equal ones the first, if at
    least ``ratio`` times as frequent; else null), root (the last form reached
    from the word; the word itself if it has none), n, n_near and form_n.

    Null texts have no words, repeated rows count each, and other columns are
    ignored."""
    words = saved(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    ), "forms")
    rooted = forms.join(last_forms(forms), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
