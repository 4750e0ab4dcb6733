"""Language-model scores against a model held in plain dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import barwise.llm.language_model as lm


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def expected(rows, held_out):
    texts = [(i, held_out(i), tokens_of(t)) for i, t in rows]
    train = [t for _, held, t in texts if not held]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    total, known = sum(words.values()), len(words)
    times = Counter(words.values())
    less = (times[1] + 1) / (times[1] + 2 * times[2] + 2)
    for i, held, text in texts:
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (known + 1))) for w in text)
        score = 0.0
        for before, w in zip([""] + text, text):
            p = (words[w] - less if words[w] else less * known) / total if known else 1.0
            if words[before]:
                p = lm.PAIR_WEIGHT * pairs[before, w] / words[before] + (1 - lm.PAIR_WEIGHT) * p
            score += math.log10(p)
        yield i, held, len(text), sum(words[w] > 0 for w in text), total, base, score


@pytest.mark.parametrize("held_out", [lambda i: i % 9 == 0, lambda i: i % 2 == 5, lambda i: i % 1 == 0])
def test_matches_plain_model(spark, docs, monkeypatch, held_out):
    monkeypatch.setattr(lm, "BUCKET_TOKENS", 1000)
    monkeypatch.setattr(lm, "PIECE_TOKENS", 70)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    condition = F.col("doc_id").isin([i for i, _ in rows if held_out(i)])
    got = sorted(map(tuple, lm.score_texts(docs, condition).collect()))
    want = sorted(expected(rows, held_out))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:], rel=1e-9, abs=1e-9)


def test_probabilities_add_up_to_one():
    """The known words and all unknown ones together make 1."""
    count = np.array([7, 1, 1, 2, 30, 0])
    assert (10 ** lm.word_logs(count, 41, 5, 2, 1)).sum() == pytest.approx(1.0)


def test_scores_no_rows(spark, empty):
    assert lm.score_texts(empty, F.lit(True)).collect() == []


def test_held_out_texts_gain_over_single_words(spark, sf001):
    rows = lm.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert rows[0] > rows[1] + 0.1 * rows[2]
