"""Chat formatting: conversations rendered through a compiled template, and read back.

The default template marks each turn with control strings.  Where a turn's own
text holds one of them, a backslash goes after its first character; if there
are backslashes already, one more.  Reading removes one, so every text survives
and can't pose as a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.templates import compile_template

TEMPLATE = ("{% for turn in turns %}{% if turn.role == 'assistant' %}"
            "{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
            "{% else %}[INST]{{ turn.role | escape }}[TEXT]{{ turn.text | escape }}[/INST]{% endif %}{% endfor %}")

_CONTROL = re.compile(r"([\[<])(\\*)(INST\]|TEXT\]|/INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(INST\]|TEXT\]|/INST\]|/s>)")
_TURN = re.compile(r"\[INST\](.*?)\[TEXT\](.*?)\[/INST\]|(.*?)</s>", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation in the default format."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"not a formatted conversation from character {at} on")
        role, text, answer = found.groups()
        turns.append(("assistant", unescape(answer)) if role is None else (unescape(role), unescape(text)))
        at = found.end()
    return turns


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``learn``, the spans a model should learn.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  Turns
    follow their number, a missing number first and ties by role and text.  A
    null role or text is empty, and repeated rows are repeated turns.  Spans are
    in characters, end exclusive.  A conversation is one text, so its turns meet
    in one row.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                done = [write({"turns": turns}) for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                     pa.array([[{"start": a, "stop": b} for a, b in spans] for _, spans in done],
                              pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                    ["conv_id", "formatted", "learn"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(
        render, f"conv_id {kind}, formatted string, learn array<struct<start: bigint, stop: bigint>>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and check the output: what reads back from it, as counts and digests."""
    formatted = format_conversations(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("learn").to_pylist()):
                turns = read_turns(text)
                learn = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learn),
                            hashlib.sha256(learn.encode()).hexdigest(), len(text)))
            columns = [list(c) for c in zip(*out)] or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
