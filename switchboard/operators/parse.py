"""Typing raw switch lines by their positional layout.

Everything here is a column expression over ``split(line, ';', -1)``: the work
stays inside whole-stage code generation and parallelises per input split.
A line is rejected, with a reason, when it is too short to hold every kept
field or when a non-empty kept token is not a valid value of its type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.layout import DEFAULT_LAYOUT, DOUBLE, FLOAT, INT, LONG, STRING, TIMESTAMP, Field, Layout

# Optionally signed ASCII digits; the cast then checks the 32/64-bit range.
# The patterns end in \z: $ would also accept a line terminator after the value.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal notation, no exponent, no blanks.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-MM-dd+HH:mm:ss with an optional fraction of one to three digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\+[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"

REJECT_REASON = "reject_reason"
TOKENS = "_tokens"
TYPED = "_typed"


def sql_text(value: str) -> str:
    """A Spark SQL raw string literal holding ``value`` exactly."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"r'{value}'"


def _typed_sql(token: str, field: Field) -> str | None:
    """SQL typing a non-empty kept token: NULL when it is not a valid value; None for strings."""
    if field.type == STRING:
        return None
    if field.type in (INT, LONG, FLOAT, DOUBLE):
        pattern = sql_text(INTEGER_TEXT if field.type in (INT, LONG) else DECIMAL_TEXT)
        return f"CASE WHEN {token} RLIKE {pattern} THEN try_cast({token} AS {field.type}) END"
    if field.type == TIMESTAMP:
        # The '+' separates date and time; a trailing Z pins the text to UTC
        # whatever the session time zone is.
        pattern = sql_text(TIMESTAMP_TEXT)
        return (f"CASE WHEN {token} RLIKE {pattern} THEN "
                f"try_cast(concat(regexp_replace({token}, r'\\+', ' '), 'Z') AS TIMESTAMP) END")
    raise ValueError(f"unsupported field type {field.type}")


def _value_sql(token: str, typed: str | None, field: Field) -> str:
    """The column value: the field's default for an empty token, else the typed token."""
    if field.type == STRING:
        default = sql_text(field.default if field.default is not None else "")
        return f"CASE WHEN {token} = '' THEN {default} ELSE {token} END"
    if field.type == TIMESTAMP:
        return typed
    default = "NULL" if field.default is None else repr(field.default)
    return f"CASE WHEN {token} = '' THEN CAST({default} AS {field.type}) ELSE {typed} END"


def split_tokens(line: Column, delimiter: str = ";") -> Column:
    """All fields of a line, empty ones included (no quoting, no trimming)."""
    return F.split(line, re.escape(delimiter), -1)


def parse_lines(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT, line_col: str = "line") -> DataFrame:
    """Add one typed column per kept field and a ``reject_reason`` column.

    ``reject_reason`` is NULL for lines that parse.  Typed columns are named
    after the fields in lower case.  All input columns pass through.  The
    projection is generated as SQL text, so the whole layout is planned in
    one call however many fields it keeps.
    """
    kept = layout.kept()
    need = layout.min_fields()
    # Each one-element explode is an optimizer barrier.  The first keeps
    # filters on the reject reason or typed fields from being pushed into
    # the scan with split() inlined once per reference, so each line is
    # split exactly once.  The second types every kept token once: value
    # and validity both read the typed result instead of re-running the
    # pattern match and cast.
    tokenized = lines.select(
        *lines.columns, F.explode(F.array(split_tokens(F.col(line_col), layout.delimiter))).alias(TOKENS))
    typed_parts = []
    for i, field in enumerate(kept):
        typed = _typed_sql(f"get({TOKENS}, {field.position})", field)
        if typed is not None:
            typed_parts.append(f"'t{i}', {typed}")
    passed = [f"`{c}`" for c in lines.columns] + [TOKENS]
    if typed_parts:
        tokenized = tokenized.selectExpr(
            *passed, f"explode(array(named_struct({', '.join(typed_parts)}))) AS {TYPED}")
    enough = f"size({TOKENS}) >= {need}"
    values, checks = [], []
    for i, field in enumerate(kept):
        token = f"get({TOKENS}, {field.position})"
        typed = None if field.type == STRING else f"{TYPED}.t{i}"
        values.append(f"CASE WHEN {enough} THEN {_value_sql(token, typed, field)} END AS {field.column}")
        if typed is not None:
            checks.append(f"CASE WHEN NOT ({token} = '' OR {typed} IS NOT NULL) "
                          f"THEN 'bad {field.name} at field {field.position}' END")
    short = (f"CASE WHEN `{line_col}` IS NULL OR NOT {enough} THEN "
             f"concat('too few fields: ', CAST(coalesce(size({TOKENS}), 0) AS STRING), ' < {need}') END")
    reason = f"coalesce({', '.join([short, *checks])}) AS {REJECT_REASON}"
    return tokenized.selectExpr(*[f"`{c}`" for c in lines.columns], *values, reason)


def records_of(parsed: DataFrame, layout: Layout = DEFAULT_LAYOUT,
               keys: tuple[str, ...] = ("topic_partition", "msg_offset"), carry: tuple[str, ...] = ()) -> DataFrame:
    """The parsing rows of a :func:`parse_lines` result."""
    return parsed.where(F.col(REJECT_REASON).isNull()).select(*keys, *carry, *kept_columns(layout))


def rejects_of(parsed: DataFrame, keys: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """The rejected rows of a :func:`parse_lines` result, with line and reason."""
    return (parsed.where(F.col(REJECT_REASON).isNotNull())
            .select(*keys, "line", F.col(REJECT_REASON).alias("reason")))


def compact_parsed(parsed: DataFrame) -> DataFrame:
    """Drop the raw text of lines that parsed; only rejects still need it."""
    return parsed.withColumn("line", F.when(F.col(REJECT_REASON).isNotNull(), F.col("line")))


def kept_columns(layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    return [f.column for f in layout.kept()]


def parse_records(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                  keys: tuple[str, ...] = ("topic_partition", "msg_offset"),
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose line parses, with message keys, typed kept fields and ``carry`` columns."""
    return records_of(parse_lines(lines, layout), layout, keys, carry)


def parse_rejects(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                  keys: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Rows whose line does not parse, with the line unchanged and the reason."""
    return rejects_of(parse_lines(lines, layout), keys)


def select_input_fields(lines: DataFrame, fields: tuple[tuple[str, str], ...], keep: tuple[str, ...],
                        defaults: dict[str, object] | None = None, delimiter: str = ";",
                        keys: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Parse with a caller-supplied layout and keep-list; unlisted fields are never typed."""
    layout = Layout(fields=tuple(fields), keep=tuple(keep),
                    defaults=tuple((defaults or {}).items()) if defaults is not None
                    else DEFAULT_LAYOUT.defaults,
                    delimiter=delimiter)
    return parse_records(lines, layout, keys)
