"""Text operators against plain Python on made-up documents."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from barwise.llm import (
    benchmark_overlap,
    near_copies,
    personal_data,
    quality_rules,
    shared_passages,
    site_quality,
    source_mix,
    token_files,
)
from barwise.llm.components import components


def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("width", [1, 7, 16, 31, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    assert (token_files.unpack(packed, width, 0, 1000) == ids).all()
    assert (token_files.unpack(packed, width, 333, 77) == ids[333:410]).all()


def test_token_files_hold_the_ids_of_whole_texts(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.token_index(docs, path).collect()}
    for doc, text in sorted(texts(docs).items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.token_index(empty, path).count() == 0


def test_words_are_encoded_as_in_their_texts():
    """Made-up texts where case, signs, marks and joined characters matter."""
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    said = ["İstanbul İ ÿ× ×. ß. <|endoftext|>. <|endoftext|>*** a'S. don't* ñ%%", "ﬁ Å 한국어 ไทย. a̧b ª. ẞ ’s. 12. 3$ .", None, "", "³. Ã. ÷* '.LL"]
    encode = token_files.WordEncoder(open(path).read())
    ids, counts = encode(pa.array(said))
    whole = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in said]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(x) for x in whole]


def test_mix_reaches_limits_and_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes, [1, 2, 3]).collect()}
    assert got["a"] == 30 and got["c"] == 270 and got[None] == 0 and abs(got["b"] - 800) < 1e-6
    first, again = ({r.doc_id: r.copies for r in source_mix.mixed(d, [1, 2, 3]).collect()} for d in (docs, docs.repartition(5)))
    assert first == again and max(first.values()) <= 3
    assert source_mix.mixed(empty, [1]).count() == 0


def test_passages_of_earlier_documents_go(docs, empty):
    first: dict[tuple, int] = {}
    split = {d: t.encode().split() for d, t in sorted(texts(docs).items())}
    for doc, words in split.items():
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc)
    for row in shared_passages.without_repeats(docs).collect():
        words, gone = split[row.doc_id], set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < row.doc_id:
                gone.update(range(i, i + 13))
        assert row.kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
    assert shared_passages.without_repeats(empty).count() == 0


def test_rows_of_one_id_keep_their_own_words(spark):
    """Made-up rows: ids 2 and 3 stand for two texts each."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, b), (2, f"{c} {a}"), (2, b), (3, "short"), (3, f"x {b}")]
    left = shared_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept) for r in left) == sorted([(1, a), (2, b), (2, c), (2, b), (3, "short"), (3, "x")])


def test_anchors_of_every_document_count(spark):
    shared = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, " ".join([shared, *(f"own{i}x{k}" for k in range(30))])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert 1 <= len(shared_passages.frequent_anchors(docs, 13, 20)) <= 80


def test_near_copies_match_all_pairs(docs, empty):
    runs = {}
    for doc, text in texts(docs).items():
        words = text.encode().split()
        runs[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = defaultdict(set)
    for a in runs:
        for b in runs:
            if a != b and runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                links[a].add(b)
    for row in near_copies.near_copies(docs).collect():
        assert row.n_links == len(links[row.doc_id])
        assert row.class_id == min([row.doc_id, *links[row.doc_id]])
    assert near_copies.near_copies(empty).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 1)
    monkeypatch.setattr(near_copies, "NODE_ROWS", 1)
    assert {r.doc_id: r for r in near_copies.near_copies(docs).collect()} == whole


def test_revisions_in_a_large_node_stay_linked(spark, monkeypatch):
    """Made-up sketches of one node: each is like the next one only."""
    monkeypatch.setattr(near_copies, "NODE_ROWS", 4)
    rows = [(i, [7], bytes([1] * 12 * i + [0] * (128 - 12 * i))) for i in range(11)]
    monkeypatch.setattr(near_copies, "SKETCH_MARGIN", near_copies.SIMILARITY - 0.9)
    signed = spark.createDataFrame(rows, "doc_id long, nodes array<long>, sketch binary")
    assert {r.component for r in components(near_copies.possible_links(signed)).collect()} == {0}
    assert components(near_copies.possible_links(signed)).count() == len(rows)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100 + i, 99) for i in range(1, 20)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 99 for i in range(99, 120) if i != 100}


def test_benchmark_phrases(spark, docs, empty):
    all_texts = texts(docs)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", all_texts[3])
    items = [("long", " ".join(words[20:35]).replace("th", "TH")), ("short", "some NEW words"), ("none", "!!"), ("null", None), (None, "one"), ("absent", "never said")]
    rows = benchmark_overlap.search(
        benchmark_overlap.build_index(docs), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    found = {r.doc_id: (r.n_hit, sorted(r.items)) for r in rows if r.n_hit}
    whole = " ".join(words[20:35])
    holders = {d for d, t in all_texts.items() if whole in t}
    assert {d for d, (_, i) in found.items() if "long" in i} >= holders
    assert found[24] == (3 + (15 if 24 in holders else 0), ["long", "short"] if 24 in holders else ["short"])
    assert len(rows) == len(all_texts) and found[3][0] == 15
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_overlap.search(benchmark_overlap.build_index(docs), nothing).where("n_hit > 0").count() == 0
    assert benchmark_overlap.search(benchmark_overlap.build_index(empty), nothing).count() == 0


def test_phrases_in_texts_of_one_word(spark):
    docs = spark.createDataFrame([(1, "yes yes"), (2, "no")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), (None, "No"), (None, "yes yes"), ("b", "yes no")], "item_id string, text string")
    found = benchmark_overlap.search(benchmark_overlap.build_index(docs), items).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, set(r.items)) for r in found}
    assert got == {1: (2, 2, {"a", None}), 2: (1, 1, {None})}


def test_repeated_windows(docs, empty):
    split = {d: t.encode().split() for d, t in texts(docs).items()}
    for row in quality_rules.quality_verdicts(docs).collect():
        places, words, inside = defaultdict(list), split[row.doc_id], set()
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        for found in places.values():
            if len(found) > 1:
                inside.update(j for i in found for j in range(i, i + 8))
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_limits_of_each_source(spark):
    """Made-up measures of groups of many and of few documents."""
    rng = random.Random(5)
    sizes = {("en", "a"): 900, ("en", None): 40, (None, "a"): 1, ("fr", "b"): 300}
    rows = [
        (*group, 100, rng.randint(400, 700), rng.choice([0, 0, rng.randint(1, 60)]), 10, rng.randint(0, 5))
        for group, n in sizes.items() for _ in range(n)
    ]
    schema = "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long"
    measures = spark.createDataFrame([*rows, ("en", "a", 0, 0, 0, 0, 0)], schema)

    def quartile(values, share):
        return sorted(values)[max(math.ceil(share * len(values)) - 1, 0)]

    rate = {"symbol_rate": lambda r: r[4] / r[3], "dup_line_rate": lambda r: r[6] / r[5], "word_length": lambda r: r[3] / r[2]}
    limits = {(r.lang, r.source): r for r in quality_rules.adaptive_limits(measures).collect()}
    assert set(limits) == set(sizes)
    for (lang, source), n in sizes.items():
        for name, of in rate.items():
            own, whole = ([of(r) for r in rows if r[0] == lang and (everywhere or r[1] == source)] for everywhere in (False, True))
            low, high = ((n * quartile(own, q) + 100 * quartile(whole, q)) / (n + 100) for q in (0.25, 0.75))
            want = high + max(4 * (high - low), quality_rules.MARGINS[name])
            assert limits[lang, source][f"max_{name}"] == pytest.approx(want, rel=0.06)
    again = quality_rules.adaptive_limits(measures.repartition(7)).collect()
    assert {(r.lang, r.source): r for r in again} == limits


def test_personal_data_spans(spark, empty):
    # Numbers and addresses made up for this test.
    made_up = [
        "write to a.b@mail.example.com or 10.0.0.1, not 300.1.1.1",
        "é call +1 (017) 555-7713 now, card 4111 1111 1111 1111 or 4111 1111 1111 1112",
        "a@b.c%d@e.f " + "9" * 30000,
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    got = [r.spans for r in personal_data.find_personal_data(docs, {}).orderBy("doc_id").select(personal_data.written("base").alias("spans")).collect()]
    assert got == ["email:9:29,ip:33:41", "phone:7:24,card:35:54", "email:0:5,email:5:11", ""]
    assert personal_data.train_models(empty) == {}


def added_spans(docs, models) -> dict[int, int]:
    found = personal_data.find_personal_data(docs, models)
    return {r.doc_id: len(r.spans) - len(r.base) for r in found.collect()}


def test_models_accept_numbers_without_plus(spark):
    # Made-up phone numbers, half of them without a plus, and made-up order numbers.
    rows = [(i, f"we {'+' * (i % 2)}1 ({i % 900 + 100}) 555-{7000 + i % 999} soon") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    orders = spark.createDataFrame([(1000 + i, f'order = "{10**9 + i * 7919}" sent') for i in range(300)], docs.schema)
    new = [
        "it is 1 (222) 555-1234 soon", "it is (222) 555-1234 soon", 'order = "1234567890" sent', "we 1234567890 soon",
        "on 2024-01-12 10.30 soon", "about 1 234 567 890 or 12.345.678.901", "a 4111 1111 1111 1112 b",
    ]
    new = spark.createDataFrame(list(enumerate(new)), docs.schema)
    for corpus in (docs, docs.union(orders)):
        models = personal_data.train_models(corpus)
        assert added_spans(docs, models) == {i: 1 - i % 2 for i in range(400)}
        assert added_spans(new, models) == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


def test_models_learn_from_every_text(spark):
    """The only text with phone numbers comes after 24,000 order numbers, by hash
    too.  All numbers are made up."""
    orders = spark.range(240).selectExpr("concat_ws(' and ', transform(sequence(1, 100), i -> concat('order ', 1000000000 + 7919 * (100 * id + i)))) text")
    last = orders.selectExpr("max(xxhash64(text))").first()[0]
    phones = spark.range(10000).selectExpr("concat('call +1 (222) 555-', 1000 + id % 9000, ' or +1 (333) 555-', 1000 + id) text")
    phones = phones.where(f"xxhash64(text) > {last} and pmod(xxhash64(text), 4) > 0").orderBy("text").limit(1)
    assert "phone" in personal_data.train_models(orders.union(phones))


def test_phone_numbers_of_a_table_are_found_without_their_plus(spark):
    """In every other text the plus signs are taken away for this test."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    phone = r"\\+(?=1 \\([0-9]{3}\\) )"
    cut = docs.selectExpr("doc_id", f"if(doc_id % 2 = 0, regexp_replace(text, '{phone}', ''), text) text", f"size(regexp_extract_all(text, '{phone}', 0)) n")
    added = added_spans(cut, personal_data.train_models(cut))
    taken = {r.doc_id: r.n if r.doc_id % 2 == 0 else 0 for r in cut.where("text is not null").collect()}
    assert sum(min(added[d], n) for d, n in taken.items()) >= 0.95 * sum(taken.values()) > 0
    assert sum(max(added[d] - n, 0) for d, n in taken.items()) <= 0.02 * sum(taken.values())


def test_quality_limit_holds_for_corrected_odds(spark):
    """Made-up odds: only with the shares of their groups do they tell good texts."""
    held_out = [("a", None, -1.0, 1), ("a", None, -3.0, 0), ("b", "en", 1.0, 0), ("b", "en", 3.0, 1)] * 3
    held_out = spark.createDataFrame(held_out, "source string, lang string, text_odds double, good int")
    shares = [("a", None, 1 / (1 + math.exp(-2)), 0.5), ("b", "en", 1 / (1 + math.exp(2)), 0.5)]
    shares = spark.createDataFrame(shares, "source string, lang string, group_share double, overall_share double")
    assert site_quality.quality_limit(held_out, shares) == pytest.approx(0, abs=1e-6)
    assert site_quality.quality_limit(held_out.where("good = 9"), shares) == 0


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = site_quality.judge(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    clean, kept = judged.where("quality = 1 and toxic = 0"), judged.where("kept")
    assert clean.where("kept").count() >= 0.95 * clean.count()
    assert kept.where("quality = 0").count() <= 0.5 * judged.where("quality = 0").count()
    assert kept.where("toxic = 1").count() <= 0.5 * judged.where("toxic = 1").count()
    assert site_quality.judge(docs.limit(0), labels).count() == 0
    assert site_quality.judge(docs, labels.limit(0)).where("not kept").count() == 0
