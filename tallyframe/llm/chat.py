r"""Conversations as one marked text each, with the parts that count for the loss.

A run of turns by one role becomes a block::

    <turn assistant>
    first text
    <turn/>
    second text
    </turn>

Marks stand at the start of a line. Where a text holds ``<turn`` or ``</turn``,
behind any number of backslashes, one more backslash is put in front; reading
takes one away. Every text comes back as it was. Everything here is a Spark
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BETWEEN, _END = "\n<turn/>\n", "\n</turn>\n"


def _escape(text):
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def _unescape(text):
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``, an array of ``text`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Joined in order, the segment texts are the formatted conversation
    (:func:`formatted_text`). ``loss`` marks the texts of the role ``trained``
    and nothing else. Turns are ordered by ``turn``, then role and text, NULL
    first, and repeated rows are repeated turns. A NULL role or text is empty,
    and rows with a NULL ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), _escape(F.coalesce("text", F.lit(""))).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    rows = rows.withColumn("begins", begins)
    blocks = F.transform(
        "begins",
        lambda begin, k: F.struct(
            F.get("turns", begin)["role"].alias("role"),
            F.slice("turns", begin + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - begin)["text"].alias("texts"),
        ),
    )

    def segment(text, loss=F.lit(False)):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(block):
        head = F.concat(F.lit("<turn "), F.url_encode(block["role"]), F.lit(">\n"))
        texts = F.transform(
            block["texts"],
            lambda text, k: F.array(
                segment(F.when(k == 0, head).otherwise(F.lit(_BETWEEN))), segment(text, block["role"] == trained)
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(_END))))

    return rows.select("conv_id", F.flatten(F.transform(blocks, segments)).alias("segments"))


def formatted_text(segments="segments"):
    """The whole formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def loss_text(segments="segments"):
    """All text that counts for the loss, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def read_turns(formatted):
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, _END), lambda block: block != "")

    def turns(block):
        role = F.url_decode(F.regexp_extract(block, r"^<turn ([^>]*)>\n", 1))
        body = F.regexp_replace(block, r"^<turn [^>]*>\n", "")
        return F.transform(F.split(body, _BETWEEN), lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))
