"""Repair of switch records whose damage is known."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.layout import DEFAULT_LAYOUT, TIMESTAMP, Layout
from switchboard.operators.parse import TIMESTAMP_TEXT, split_tokens

TRUNK_FIELDS = ("i_tg_id", "e_tg_id")
SPACED_TIME = TIMESTAMP_TEXT.replace(r"\+", " ")  # a space where the plus sign belongs
PREFIXED_TRUNK = r"^T[0-9]+\z"


def repaired_line(line: str | Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The line with the plus sign back in kept times and without a ``T`` before trunk numbers; all else stays."""
    times = [f.position for f in layout.kept() if f.type == TIMESTAMP]
    trunks = [f.position for f in layout.kept() if f.column in TRUNK_FIELDS]

    def token(text: Column, position: Column) -> Column:
        return (F.when(position.isin(times) & text.rlike(SPACED_TIME), F.replace(text, F.lit(" "), F.lit("+")))
                .when(position.isin(trunks) & text.rlike(PREFIXED_TRUNK), F.substr(text, F.lit(2)))
                .otherwise(text))

    tokens = split_tokens(F.col(line) if isinstance(line, str) else line, layout.delimiter)
    return F.array_join(F.transform(tokens, token), layout.delimiter)
