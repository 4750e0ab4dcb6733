"""Render conversations as one training text each, with a loss mask.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Every rendered turn
is parsed again; one that does not give back its role and text holds control
strings of its own and is escaped: each ``<|`` gets a backslash inside, and so
does each ``<\\|``, ``<\\\\|`` and so on, which makes escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, SEPARATOR, 1)
        rest = F.substring(piece, F.length(role) + len(SEPARATOR) + 1, F.length(piece))
        return F.struct(
            unescape(role).alias("role"), unescape(F.substring_index(rest, END, 1)).alias("text")
        )

    pieces = F.split(formatted, r"\Q" + START + r"\E", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role, text; other columns are ignored.  Turns
    follow each other by ``turn`` (null first), then role and text; repeated
    rows stay.  A null role or text is empty, and rows without a conv_id make
    one conversation.  ``loss_spans`` are the (start, length), in characters
    from 0, of the escaped texts that ``trained_role`` said."""
    turns = turns.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    plain = render(F.col("role"), F.col("text"))
    same = parse(plain) == F.array(F.struct("role", "text"))
    kept = [F.when(same, F.col(c)).otherwise(escape(F.col(c))).alias(f"safe_{c}") for c in ("role", "text")]
    turns = turns.select("*", *kept).withColumn("piece", render(F.col("safe_role"), F.col("safe_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1
    )
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    head = F.length("safe_role") + len(START) + len(SEPARATOR)
    span = F.struct((F.col("start") + head).alias("start"), F.length("safe_text").cast("long").alias("length"))
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss_spans"),
    )
    return grouped.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what the formatted texts say when read back."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    read = format_conversations(turns).withColumn("turns", parse(F.col("formatted")))
    read = read.withColumn("said", F.array_join(said, "")).withColumn("trained", F.array_join(trained, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
