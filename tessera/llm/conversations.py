"""Formats conversations as training text and reads the files back.

The files (Parquet) hold one row per conversation: its text and, in ``learnt``, the start and end character of each passage that the model
learns from. A conversation of over ``ROW_CHARS`` characters takes several rows, numbered by ``piece`` and each of whole texts, with ``last`` on
the final one. Turns are streamed from a sort to the file and back, so memory holds a turn or a row, not a conversation.

Turns are rendered in ascending order, NULL first; repeated ones all count, ordered by role and text. NULL texts and roles are empty, and
rows without a conversation id form a conversation of their own.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat_template import END, SEPARATOR, START, TURNS, compiled, unescape

ROW_CHARS = 1 << 20
#: Rows that are handed on to Spark together.
BATCH_ROWS = 256
FORMATTED = "conv_id bigint, piece int, last boolean, text string, learnt array<struct<start: int, end: int>>"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TYPES = {FORMATTED: pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("last", pa.bool_()), ("text", pa.string()),
                                ("learnt", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]),
          DIGESTS: pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                              ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])}


def _by_conversation(rows_of: Callable[[int | None, Iterator[dict]], Iterator[dict]], schema: str):
    """Applies a function to the rows of each conversation, which arrive in order, and batches what it gives."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS)
                for row in batch.slice(start, BATCH_ROWS).to_pylist())
        made = (out for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]) for out in rows_of(conv_id, group))
        while held := _some(made):
            yield pa.RecordBatch.from_pylist(held, _TYPES[schema])
    return run


def _some(rows: Iterator[dict]) -> list[dict]:
    """The next rows, up to ``BATCH_ROWS`` of them or about ``ROW_CHARS`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) >= BATCH_ROWS or chars >= ROW_CHARS:
            break
    return held


def formatted(conversations: DataFrame, template: str = TURNS, row_chars: int = ROW_CHARS) -> DataFrame:
    """One row per conversation (more for a very long one) in the layout above.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    def rows_of(conv_id: int | None, turns: Iterator[dict]) -> Iterator[dict]:
        messages = ({"role": turn["role"] or "", "text": turn["text"] or ""} for turn in turns)
        texts, learnt, size, piece = [], [], 0, 0
        for text, generated in render(messages=messages):
            if size >= row_chars:
                yield {"conv_id": conv_id, "piece": piece, "last": False, "text": "".join(texts), "learnt": learnt}
                texts, learnt, size, piece = [], [], 0, piece + 1
            if generated:
                learnt.append({"start": size, "end": size + len(text)})
            texts.append(text)
            size += len(text)
        yield {"conv_id": conv_id, "piece": piece, "last": True, "text": "".join(texts), "learnt": learnt}

    render = compiled(template)
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_by_conversation(rows_of, FORMATTED), FORMATTED)


def _digest(conv_id: int | None, pieces: Iterator[dict]) -> Iterator[dict]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    open_turn = ""
    for piece in pieces:
        text = piece["text"]
        chars += len(text)
        for span in piece["learnt"]:
            said = unescape(text[span["start"] : span["end"]])
            loss_chars += len(said)
            loss.update(said.encode())
        *whole, open_turn = (open_turn + text).split(END)
        for turn in whole:
            role, said = turn.removeprefix(START).split(SEPARATOR)
            turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            n_turns += 1
    yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
           "loss_sha256": loss.hexdigest(), "formatted_chars": chars}


def digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation in the files, made with the standard template: checksums of its turns and of what the model learns."""
    rows = spark.read.parquet(folder)
    whole = F.col("last") & (F.col("piece") == 0)
    spread = rows.where(~whole).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    digest = _by_conversation(_digest, DIGESTS)
    return rows.where(whole).mapInArrow(digest, DIGESTS).unionByName(spread.mapInArrow(digest, DIGESTS))
