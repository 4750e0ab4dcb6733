"""Find personal data: validated patterns, and more spans that a model accepts.

Four patterns with strict checks give the base spans.  Looser generators then
propose further phone and card numbers (no leading plus, unusual separators),
and boosted trees score them by their format and by what stands around them.

The trees learn from proposals whose nature is known: validated numbers, also
as they are written without their country code or with other separators;
numbers that a word before them names; numbers that fail a check or stand in an
identifier; and dates, amounts, ids and the like in usual formats.  A number
that merely lacks the plus teaches nothing.  The limit is set so that hardly
any held-out number known to be something else reaches it.  The trees are
applied as plain SQL expressions inside the scan of the texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import documents, saved

# In each pattern, (?:\G|(?<!..)) skips starts inside a run that was already
# tried, which keeps the search linear on long runs without changing matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
DIGITS = {"card": (12, 19), "phone": (9, 15)}
PROPOSED = {
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20._/-]{0,2}[0-9]){11,}+",
    "phone": r"(?:\G|(?<![0-9(]))\(?[0-9][\x20().0-9/-]{6,}[0-9]",
}
CONTEXT = 24
FALSE_SHARE = 0.01  # of the numbers known to be something else, so many may reach the limit
FEATURES = [
    "digits", "length", "luhn", "longest_run", "first_run", "last_run", "runs", "spaces", "dots", "dashes", "brackets",
    "after_letter", "before_letter", "after_quote", "phone_word", "card_word", "other_word",
]
# Usual formats of numbers that are neither phone nor card numbers; # is any digit.
OTHER_NUMBERS = [
    "#########", "##########", "############", "##############", "################",  # ids
    "20##-0#-1#-1###", "20##-0#-1# 1#.##", "20##/0#/2# 0#.##.##", "1#.0#.20## - 2#.0#.20##", "0#/1#/20##-0#/2#/20##",  # dates
    "19##-20## ####", "#####.######", "##.##### #.#####", "# ### ### ###", "##.###.###.###", "### ### ### ###",  # years, amounts
    "#.#.##.###.##", "## # ### ## ##", "#### ### ## ####", "###-#-##-######-#",  # versions, columns, books
]
EXAMPLES = 200  # of each format
NUMBERS_PER_EXAMPLE = 5  # so many numbers of a large corpus weigh no more than one example


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return (F.length(digits) > 0) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    digits = F.regexp_replace(value, "[^0-9]", "")
    fits = F.length(digits).between(*DIGITS[kind])
    return F.when(fits, luhn(digits)).otherwise(F.lit(False)) if kind == "card" else fits


def matches(docs: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add the matches of ``pattern`` as an array of (start, end, value).

    Places count characters.  The text between matches tells where they lie.
    Texts without a ``hint`` character are not searched."""
    may = F.col("text").rlike(hint)
    docs = docs.withColumn("_found", F.when(may, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    between = F.transform(F.split("text", pattern, -1), lambda x: F.length(x))
    docs = docs.withColumn("_between", F.when(F.size("_found") > 0, between))

    def add(state: Column, i: Column) -> Column:
        value = F.get("_found", i)
        start = state["at"] + F.get("_between", i)
        end = start + F.length(value)
        return F.struct(
            end.alias("at"),
            F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), value.alias("value")))).alias("out"),
        )

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    spans = F.aggregate(F.sequence(F.lit(0), F.size("_found") - 1), begin, add, lambda state: state["out"])
    spans = F.when(F.size("_found") > 0, spans).otherwise(empty)
    return docs.withColumn(name, spans).drop("_found", "_between")


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add the column ``base``: validated spans as (start, rank, end), sorted."""
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        docs = matches(docs, f"_{kind}", pattern, {"email": "@", "phone": r"\+"}.get(kind, "[0-9]"))
        kept = F.filter(f"_{kind}", lambda s: valid(kind, s["value"]))
        docs = docs.withColumn(
            f"_{kind}",
            F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))),
        )
    names = [f"_{kind}" for kind in KINDS]
    return docs.withColumn("base", F.sort_array(F.concat(*names))).drop(*names)


def features(value: Column, before: Column, after: Column) -> Column:
    """A proposed number in the order of FEATURES: its format, and what the text
    before and the character after it show."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # The plus sign decides about base spans, so the trees must not see it.
    before = F.regexp_replace(before, r"\+$", "")
    runs = F.transform(F.filter(F.split(value, "[^0-9]+"), lambda run: run != ""), lambda run: F.length(run))
    flags = [
        before.rlike(r"[\p{L}_]$"), after.rlike(r"[\p{L}_]"), before.rlike("[\"'=]$"),
        before.rlike(r"(?i)\b(phone|telefon|tel|call|ring|dial|fax|mobile?)\b[^\p{L}]*$"),
        before.rlike(r"(?i)\b(card|visa|credit|mastercard|karte)\b[^\p{L}]*$"),
        before.rlike(r"(?i)\b(order|invoice|ref|reference|id|isbn|serial|version|account|ticket)\b[^\p{L}]*$"),
    ]
    amounts = [F.length(digits), F.length(value), luhn(digits).cast("int"), F.array_max(runs), F.get(runs, F.lit(0)), F.element_at(runs, -1), F.size(runs)]
    amounts += [F.length(value) - F.length(F.translate(value, c, "")) for c in (" ", ".", "-", "()")]
    return F.array(*[x.cast("double") for x in [*amounts, *flags]])


def surroundings(span: Column) -> tuple[Column, Column]:
    """The text before a span, up to CONTEXT characters, and the next character."""
    before = F.substring(F.col("text"), F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    return before, F.substring(F.col("text"), span["end"] + 1, F.lit(1))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def with_proposals(docs: DataFrame) -> DataFrame:
    """Add one column of proposed spans, with value and features, per generator."""
    for kind, pattern in PROPOSED.items():
        docs = matches(docs, f"_{kind}", pattern, "[0-9]")
        low, high = DIGITS[kind]
        fits = F.filter(
            f"_{kind}", lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(low, high)
        )
        seen = F.transform(fits, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "value")], features(s["value"], *surroundings(s)).alias("features")))
        docs = docs.withColumn(f"proposed_{kind}", seen).drop(f"_{kind}")
    return docs


def tree_value(lines: list[str], feature: Column) -> Column:
    """One printed regression tree as an expression; consumes ``lines``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    place, limit = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = tree_value(lines, feature)
    lines.pop(0)  # the matching Else
    high = tree_value(lines, feature)
    return F.when(F.get(feature, F.lit(int(place))) <= float(limit), low).otherwise(high)


@dataclass
class SpanModel:
    """Boosted trees as text, their weights, and the score to be reached."""

    trees: list[tuple[float, str]]
    threshold: float

    def score(self, feature: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * tree_value(tree.strip().splitlines()[1:], feature)
        return total

    def accepts(self, feature: Column) -> Column:
        return self.score(feature) >= self.threshold


def known_nature(kind: str, span: Column) -> Column:
    """1.0 for a proposal known to be of ``kind``, 0.0 for one known to be
    something else, else null."""

    def has(name: str) -> Column:
        return F.get(span["features"], F.lit(FEATURES.index(name))) > 0

    def base(same: bool) -> Column:
        return F.filter("base", lambda b: (b["rank"] == KINDS.index(kind)) == F.lit(same))

    wrong = has("after_letter") | has("before_letter") | has("after_quote") | has("other_word") | overlaps(span, base(False))
    if kind == "card":
        wrong = wrong | ~has("luhn")
    return F.when(overlaps(span, base(True)), 1.0).when(wrong, 0.0).when(has(f"{kind}_word"), 1.0)


def other_writings(kind: str, value: Column) -> list[Column]:
    """The same number without its country code, or with other separators."""
    if kind == "phone":
        return [F.regexp_replace(value, r"^[0-9]{1,3}[\x20.-]+(?=.{9})", "")]
    digits = F.regexp_replace(value, "[^0-9]", "")
    return [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{sign}") for sign in (" ", "-", ".", "/")]


def held_out(key: Column) -> Column:
    return (F.pmod(key, F.lit(4)) == 0).alias("held_out")


def known_proposals(docs: DataFrame) -> DataFrame:
    """(kind, features, label, held_out, n) of all proposals whose nature is
    known: how many have these features.  A quarter of the texts is held out."""
    seen = with_proposals(with_base_spans(docs.where(F.col("text").rlike("[0-9]"))))

    def examples(kind: str, span: Column) -> Column:
        label = known_nature(kind, span)
        around = surroundings(span)
        more = F.array(*[features(v, *around) for v in other_writings(kind, span["value"])])
        every = F.concat(F.array(span["features"]), F.when(label == 1, more).otherwise(F.array().cast("array<array<double>>")))
        return F.transform(every, lambda f: F.struct(F.lit(kind).alias("kind"), f.alias("features"), label.alias("label")))

    parts = [F.flatten(F.transform(f"proposed_{kind}", partial(examples, kind))) for kind in PROPOSED]
    rows = seen.select(held_out(F.xxhash64("text")), F.explode(F.concat(*parts)).alias("row"))
    rows = rows.select("row.*", "held_out").where("label is not null")
    return rows.groupBy("kind", "features", "label", "held_out").agg(F.count("*").alias("n"))


def other_numbers(spark: SparkSession) -> DataFrame:
    """(features, held_out) of EXAMPLES numbers in each format of OTHER_NUMBERS."""
    rows = spark.range(EXAMPLES).select("id", F.explode(F.array(*[F.lit(x) for x in OTHER_NUMBERS])).alias("format"))
    key = F.xxhash64("id", "format")
    digits = F.translate(F.sha2(key.cast("string"), 256), "abcdef", "012345")
    signs = F.transform(F.split("format", ""), lambda c, i: F.when(c == "#", F.substring(digits, i + 1, F.lit(1))).otherwise(c))
    return rows.select(held_out(key), features(F.array_join(signs, ""), F.lit(" "), F.lit(" ")).alias("features"))


def train(rows: DataFrame, false_share: float = FALSE_SHARE) -> SpanModel | None:
    """Fit the trees on (features, label, n, usual, held_out) rows, each of
    which stands for ``n`` numbers.

    The limit is the lowest score that at most ``false_share`` of the held-out
    rows with label 0 reach, both of the usual formats and of the corpus; it
    asks for even odds at least.  Without both labels: None."""
    fitting = rows.where("not held_out")
    sizes = {r.label: r.n for r in fitting.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    weight = F.col("n") * F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0)
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight")
    model = trees.fit(fitting.select(array_to_vector("features").alias("features"), "label", weight.alias("weight")))
    fitted = SpanModel(list(zip(model.treeWeights, [t.toDebugString for t in model.trees], strict=True)), 0.0)
    scores = rows.where("held_out and label = 0").select("usual", "n", F.round(fitted.score(F.col("features")), 3).alias("score"))
    # One row for each score that the few trees can give.
    counts = sorted(scores.groupBy("usual", "score").agg(F.sum("n").alias("n")).collect(), key=lambda r: -r.score)
    limit = 0.0
    for usual in (True, False):
        own = [(r.score, r.n) for r in counts if r.usual == usual]
        allowed = false_share * sum(n for _, n in own)
        for score, n in own:
            allowed -= n
            if allowed < 0:
                limit = max(limit, score + 1e-3)
                break
    return SpanModel(fitted.trees, limit)


def train_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Learn from the corpus what phone and card numbers look like.

    Uses every proposal whose nature is known, counted by its features, and the
    usual formats of other numbers, which keep their weight in a large corpus.
    A kind of which the corpus shows no number has no model."""
    # Sorted, as sums of fractions depend on the order.
    rows = known_proposals(docs).sortWithinPartitions("kind", "features", "label", "held_out")
    rows = saved(rows, "proposals")
    sizes = {r.kind: r.n for r in rows.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    usual = other_numbers(docs.sparkSession).select("features", "held_out", F.lit(0.0).alias("label"), F.lit(True).alias("usual"))
    models = {}
    for kind in [kind for kind in PROPOSED if kind in sizes]:
        weight = max(1.0, sizes[kind] / (NUMBERS_PER_EXAMPLE * EXAMPLES * len(OTHER_NUMBERS)))
        own = rows.where(F.col("kind") == kind).drop("kind").withColumns({"usual": F.lit(False), "n": F.col("n").cast("double")})
        if model := train(saved(own.unionByName(usual.withColumn("n", F.lit(weight))), "training-rows")):
            models[kind] = model
    return models


def find_personal_data(docs: DataFrame, models: dict[str, SpanModel]) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs`` (with a column text).

    Both hold (start, rank, end) by start, then by rank, the place in KINDS;
    ends are exclusive.  ``spans`` has all base spans and the accepted
    proposals that overlap none of them.  A null text has no spans."""
    docs = with_proposals(with_base_spans(docs.withColumn("text", F.coalesce("text", F.lit("")))))
    docs = docs.withColumn("spans", F.col("base"))
    for kind, model in models.items():
        added = F.filter(
            f"proposed_{kind}", lambda s: model.accepts(s["features"]) & ~overlaps(s, F.col("spans"))
        )
        rank = F.lit(KINDS.index(kind)).alias("rank")
        added = F.transform(added, lambda s: F.struct(s["start"].alias("start"), rank, s["end"].alias("end")))
        docs = docs.withColumn("spans", F.when(F.size(f"proposed_{kind}") > 0, F.sort_array(F.concat("spans", added))).otherwise(F.col("spans")))
    return docs.drop(*[f"proposed_{kind}" for kind in PROPOSED])


def written(spans: str) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts and spans."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, train_models(docs)).drop("text")
    counts = [
        F.size(F.filter("base", lambda s: s["rank"] == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
