"""Chat formatting from an event log: fold what happened in each conversation into its final turns, then render them.

A chat service logs streamed deltas, edits and regenerations. The log is partitioned by conversation and
message, each part is sorted by sequence and folded, and the turns are rendered one by one, so that a
conversation with very many events is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.windows import prefix_max_before
from sparkwright.session import configure, stored

OPEN, CLOSE = "<turn>", "</turn>"
DIGESTS = "conversation {id}, turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def fold_log(log: DataFrame) -> DataFrame:
    """Final turns ``conversation, place, role, text`` of a log ``conversation, seq, message, kind, role, text``.

    ``seq`` orders the events of a conversation. A ``delta`` adds its text to the message, an ``edit`` replaces
    the text, and a ``regenerate`` replaces it and removes the messages begun since the message's start.
    Other kinds change nothing but the role. ``place`` is the sequence of a message's first event, its role the last one given.
    Events of one message with equal ``seq`` apply in the order of kind and text, repeated ones each time.
    A null text is empty, a null conversation or message is one like the others, and more columns are ignored.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    resets = F.col("kind").isin("edit", "regenerate")
    pieces = F.array_sort(F.collect_list(F.when(F.col("kind").isin("delta", "edit", "regenerate"), event)))
    messages = stored(log.groupBy("conversation", "message").agg(
        F.min("seq").alias("place"), F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.max(F.when(resets, event)).alias("reset"), F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("again"),
        pieces.alias("pieces")).select(
        "conversation", "place", "role", "again", F.array_join(F.transform(F.filter("pieces", lambda p: F.col("reset").isNull() | (
            p >= F.col("reset"))), lambda p: p["text"]), "").alias("text")), "messages")
    return _without_replaced(messages)


def _without_replaced(messages: DataFrame) -> DataFrame:
    """Drop messages begun between the start of a regenerated message and its regeneration.

    In the order of conversation and start, the running maximum of (conversation, regeneration) tells the last
    regeneration of any message begun earlier. It is taken by ranges of that order, not by conversation.
    """
    key = F.struct(F.col("conversation").isNotNull().alias("named"), "conversation")
    starts = messages.select(key.alias("key"), "place", F.when(F.col("again").isNotNull(), F.struct(key.alias("key"), "again")).alias("cut")).distinct()
    ranged = stored(starts.repartitionByRange("key", "place").withColumn("part", F.spark_partition_id()), "message-starts")
    before = prefix_max_before(ranged, ["key", "place"], "cut", F.col("part"), out="last")
    replaced = before.where((F.col("last.key") == F.col("key")) & (F.col("last.again") > F.col("place"))).select(
        F.col("key").alias("gone"), F.col("place").alias("gone_place"))
    return messages.join(replaced, (key == F.col("gone")) & F.col("place").eqNullSafe(F.col("gone_place")), "left_anti").select(
        "conversation", "place", "role", "text")


def _escaped(text: Column) -> Column:
    """Put a backslash before each control string (and those before it), so that only real marks stand bare."""
    return F.regexp_replace(text, r"(\\*</?turn>)", r"\\$1")


def render_turns(turns: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Add ``formatted``, the turn in the template, and the span ``loss_from, loss_chars`` of it that a model learns.

    A conversation is its turns' formatted texts one after another. The span holds the text of ``learned``
    roles, without marks; other turns have an empty one. A null role or text is empty.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), _escaped(role), F.lit("\n"))
    text = _escaped(F.coalesce("text", F.lit("")))
    return turns.select("*", head.alias("_head"), text.alias("_text")).select(
        *turns.columns, F.concat("_head", "_text", F.lit(f"\n{CLOSE}\n")).alias("formatted"), F.length("_head").alias("loss_from"),
        F.when(F.col("role").isin(*learned), F.length("_text")).otherwise(0).alias("loss_chars"))


def format_conversations(log: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Return ``conversation, place, role, text, formatted, loss_from, loss_chars``, one row per final turn of the log.

    See :func:`fold_log` for the log's columns and :func:`render_turns` for the template.
    """
    configure(log.sparkSession)
    return render_turns(fold_log(log), learned)


def _plain(text: str) -> str:
    return re.sub(r"\\(\\*</?turn>)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, or of a part of it that holds whole turns."""
    found = re.findall(rf"{OPEN}([^\n]*)\n(.*?)\n{CLOSE}\n", formatted, re.DOTALL)
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _plain(role)), _plain(text)) for role, text in found]


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.loss_chars, self.formatted_chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_from: int, loss_chars: int) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = _plain(formatted[loss_from:loss_from + loss_chars])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and return digests of each conversation, to verify a stored training set.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, ``loss_sha256`` and ``loss_chars`` the text to
    learn. The turns stream through in order: a task holds one batch of rows, however long a conversation is.
    """
    schema = DIGESTS.format(id=formatted.schema["conversation"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    columns = ["conversation", "formatted", "loss_from", "loss_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(batch[c].to_pylist() for c in columns)):
                if current is None or current.conversation != conversation:
                    done += [current.row()] if current else []
                    current = _Digest(conversation)
                current.add(*turn)
            if done:
                yield _batch(done)
        if current:
            yield _batch([current.row()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], names)

    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "place", "role", "formatted")
    return ordered.select(*columns).mapInArrow(digests, schema)
