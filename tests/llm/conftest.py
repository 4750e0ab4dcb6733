"""Small documents with the cases every operator must bear."""

from __future__ import annotations

import random

import pytest

import barwise.llm.words as words


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Cut texts into many slices, so that small tables use every path."""
    monkeypatch.setattr(words, "SLICE_BYTES", 3000)


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "the of and ing".split() for b in "é x yo rt ab na".split()]
    long = [" ".join(rng.choices(vocabulary, k=n)) for n in (40, 150, 400, 3000)]
    near = long[1].split()
    near[70] = "changed"
    repeated = " ".join(long[0].split()[:12] * 6)
    joined = "\t".join([long[0], "Some, new! words.", long[1][:300]])
    return [*long, long[1], long[1], " ".join(near), repeated, joined, None, "", " \n", "one", "THE END!! " * 30, long[0] + "\n" + long[0]]


@pytest.fixture()
def docs(spark):
    """Made-up texts, with an extra column named as the operators name theirs."""
    rows = [(i * 3, f"s{i % 3}" if i % 4 else None, "en" if i % 5 else None, t, "kept") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_words string").repartition(3)


@pytest.fixture()
def empty(docs):
    return docs.where("doc_id < 0")
