"""Conversations as training text: turns marked by control strings, and spans to learn from."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .templates import compile_template

#: Control strings of the default template; texts hold them only behind a backslash.
TURN, END = "###", "</turn>"
TURNS = """{% for turn in turns %}### {{ turn.role | escape }} ###
{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}</turn>
{% endfor %}"""
SPECIAL = re.compile(r"\\|###|</turn>")
ESCAPED = re.compile(r"\\(\\|###|</turn>)")
MARK = re.compile(r"\\(?:\\|###|</turn>)|(###|</turn>)")

SPAN = "array<struct<start:int,end:int>>"
FORMATTED = f"conv_id long, formatted string, generated {SPAN}"


def escape(text: str) -> str:
    """Put a backslash before control strings and backslashes."""
    return SPECIAL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns that text of the default template was made from."""
    marks = [found for found in MARK.finditer(formatted) if found[1]]
    turns = []
    for before, between, end in zip(marks[::3], marks[1::3], marks[2::3]):
        role = formatted[before.end() + 1 : between.start() - 1]
        turns.append({"role": unescape(role), "text": unescape(formatted[between.end() + 1 : end.start()])})
    return turns


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, formatted, generated``: each conversation's text, and the spans to learn from.

    ``conversations`` has a row per turn (``conv_id, turn, role, text``).  Turns come in the order
    of ``turn``, then of role and text, and repeated rows stay.  A null role or text is empty;
    rows without a ``conv_id`` form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [render({"turns": turns}) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in own] for _, own in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["conv_id", "formatted", "generated"],
            )

    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(run, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``learned`` (all text to learn from, unescaped) beside the formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            learned = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch.column("generated").to_pylist())]
            turns = pa.array(list(map(read_turns, texts)), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, turns, pa.array(learned, pa.string())], [*batch.schema.names, "turns", "learned"])

    return formatted.mapInArrow(run, f"{FORMATTED}, turns array<struct<role:string,text:string>>, learned string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of what can be read back from each formatted conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
