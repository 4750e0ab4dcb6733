"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import barwise.llm.spelling_variants as sv


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near_to = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near_to.items()}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near_to[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    rng = random.Random(7)
    stems = ["aaaaaaa", "bananana", "colourés", "Été÷abcd", "Neighbour", "z" * 3000, "ab" * 9]
    words = []
    for stem in stems:
        for times in (300, 25, 2, 2, 2, 2, 3):
            words += [stem] * times
            i = rng.randrange(len(stem))
            stem = rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + "x" + stem[i + 1 :], stem[:i] + rng.choice("axÿ") + stem[i:]])
    words += ["".join(rng.choices("ab", k=rng.randint(6, 9))) for _ in range(900)]
    rng.shuffle(words)
    return [rng.choice([" ", ", ", "ā", "1"]).join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "short once"]


@pytest.mark.parametrize("partition_words", [5, 100_000])
def test_matches_all_pairs(spark, monkeypatch, partition_words):
    monkeypatch.setattr(sv, "PARTITION_WORDS", partition_words)
    texts = made_up_texts()
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    got = sv.spelling_variants(df).collect()
    want = expected(texts)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(form and root != form for _, form, root, *_ in want)
    assert sv.spelling_variants(df.where("n = 0")).collect() == []


def test_acceptor_is_minimal():
    words = sorted(["baker", "maker", "taker", "bakers", "makers", "takers"])
    acceptor = sv.Acceptor(words)
    assert len(acceptor.arcs) == 7 and acceptor.size[acceptor.first] == 6
    assert sorted((words[i], words[j]) for i, j in sv.one_edit_apart(acceptor, acceptor)) == sorted(
        [(a + s, b + s) for a, b in [("baker", "maker"), ("baker", "taker"), ("maker", "taker")] for s in ("", "s")]
        + [(w, w + "s") for w in ("baker", "maker", "taker")]
    )
