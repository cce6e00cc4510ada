"""Chat formatting with a grammar that can be read back without loss.

A formatted conversation is a sequence of turns

    [INST]role[/INST]text</s>

The three marks are the only control strings. After rendering, each turn is parsed
again; where the parser does not give back the source, because its text holds a
mark or something that looks like an escaped one, the marks inside it are escaped
with a backslash after their first character and the turn is rendered anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.common import let

OPEN, HEADER_END, CLOSE = "[INST]", "[/INST]", "</s>"
_MARK = r"(\[|<)(\\*)(/?INST\]|/s>)"
_ESCAPED = r"(\[|<)\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    """One more backslash inside every mark, escaped or not, so that escaping can be undone."""
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _parse_turn(turn: Column) -> tuple[Column, Column]:
    """Role and text of one turn given without its closing mark."""
    header = F.substring_index(turn, HEADER_END, 1)
    role = F.substring(header, F.lit(len(OPEN) + 1), F.length(header))
    text = F.substring(turn, F.length(header) + len(HEADER_END) + 1, F.length(turn))
    return unescape(role), unescape(text)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(HEADER_END), text, F.lit(CLOSE))


def _reads_back(rendered: Column, role: Column, text: Column) -> Column:
    """Whether the parser finds exactly one turn, with this role and text."""
    parts = F.split(rendered, CLOSE, -1)
    found_role, found_text = _parse_turn(F.element_at(parts, 1))
    return (F.size(parts) == 2) & (found_role == role) & (found_text == text)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Turns stand in the order of ``turn`` (NULL first), ties in that of role and
    text; repeated rows are repeated turns. NULL roles and texts are empty.
    ``loss_spans`` lists (start, length, turn) of the texts spoken by ``trained_role``,
    the part of the string a model is trained on: start and length in characters, and
    the turn's place from 0. Rows with a
    NULL ``conv_id`` form one conversation.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    plain = _render(F.col("role"), F.col("text"))
    safe = _render(escape(F.col("role")), escape(F.col("text")))
    rendered = rows.withColumn("piece", F.when(_reads_back(plain, F.col("role"), F.col("text")), plain).otherwise(safe))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    header = F.length(F.substring_index("piece", HEADER_END, 1)) + len(HEADER_END)
    placed = rendered.select(
        "conv_id",
        F.row_number().over(order).alias("n"),
        "piece",
        (F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece") + header)
        .cast("int")
        .alias("start"),
        F.when(F.col("role") == trained_role, F.length("piece") - header - len(CLOSE)).alias("length"),
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "piece", "start", "length"))).alias("all"))
        .select(
            "conv_id",
            F.concat_ws("", "all.piece").alias("formatted"),
            F.transform(
                F.filter("all", lambda t: t["length"].isNotNull()),
                lambda t: F.struct(t["start"], t["length"], (t["n"] - 1).alias("turn")),
            ).alias("loss_spans"),
        )
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(formatted, CLOSE, -1)

    def turn(t: Column) -> Column:
        role, text = _parse_turn(t)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))), turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between.

    The string is cut into turns once; counting characters from its start for every
    span would take time in the square of a long conversation's length.
    """

    def under_mask(turns: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda s: let(
                F.get(turns, s["turn"]), lambda turn: unescape(F.substring(turn, F.length(turn) - s["length"] + 1, s["length"]))
            ),
        )

    return F.concat_ws("", let(F.split(formatted, CLOSE, -1), under_mask))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what is read back from the result.

    Per ``conv_id``: the number of turns, a digest of their roles and texts, length
    and digest of the text under the loss mask, and the formatted length.
    """
    formatted = format_conversations(turns).withColumns(
        {
            "turns": parse_conversation(F.col("formatted")),
            "trained": trained_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
