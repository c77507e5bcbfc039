"""Chat formatting with a checked round trip, in DataFrame functions only.

A turn is written as ``### role: text </turn>`` and a line end. Rendered text is parsed
again and compared with its source. Conversations that read back differently, because
their texts hold control strings, are rendered once more with those strings escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE = "### ", ": ", " </turn>\n"


def _escape(text: Column) -> Column:
    """Put a backslash into everything that the parser would take for its own."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit(COLON), F.lit(":\\ "))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _render(turns: Column, escape) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(COLON), escape(t.text), F.lit(CLOSE)))


def _parse(formatted: Column) -> Column:
    """Turns of a rendered conversation: role, text, and where the raw text stands in it."""
    pieces = F.split(formatted, r" </turn>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark
    role = lambda p: F.substring_index(p, COLON, 1)
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            _unescape(role(p).substr(F.lit(len(OPEN) + 1), F.length(p))).alias("role"),
            _unescape(p.substr(F.length(role(p)) + len(COLON) + 1, F.length(p))).alias("text"),
            (F.length(role(p)) + len(COLON)).alias("head"),
            F.length(p).alias("length"),
        ),
    )
    return parsed


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, turns read back, and the loss mask.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, then role and
    text; NULL roles and texts are empty; repeated rows are turns of their own. ``loss_spans``
    are the (start, length) in characters of the ``learned_role``'s raw texts in formatted.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = turns.select("conv_id", F.struct("turn", filled("role"), filled("text")).alias("t")).groupBy("conv_id")
    source = grouped.agg(F.array_sort(F.collect_list("t")).alias("source"))
    same = lambda parsed: F.transform(parsed, lambda t: F.struct(t.role, t.text)) == F.transform("source", lambda t: F.struct(t.role, t.text))
    plain = F.array_join(_render(F.col("source"), lambda x: x), "")
    escaped = F.array_join(_render(F.col("source"), _escape), "")
    formatted = source.withColumn("plain", plain).withColumn("formatted", F.when(same(_parse(F.col("plain"))), F.col("plain")).otherwise(escaped))
    parsed = formatted.withColumn("turns", _parse(F.col("formatted")))
    # running start of every turn in the formatted text
    ends = F.aggregate(
        "turns",
        F.array(F.lit(1)),
        lambda starts, t: F.concat(starts, F.array(F.element_at(starts, -1) + t.length + len(CLOSE))),
    )
    spans = F.filter(
        F.transform(F.arrays_zip("turns", F.slice("ends", 1, F.size("turns")).alias("begin")), lambda z: F.struct(
            z.turns.role.alias("role"), (z.begin + z.turns.head).alias("start"), (z.turns.length - z.turns.head).alias("length"))),
        lambda s: s.role == learned_role,
    )
    return parsed.withColumn("ends", ends).select(
        "conv_id",
        "formatted",
        same(F.col("turns")).alias("identical"),
        F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"),
        F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.length.alias("length"))).alias("loss_spans"),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """The texts under a loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: _unescape(formatted.substr(s.start, s.length))), "")
