"""Credentials in text: known formats, and strings that are too random to be words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Kind, pattern, and the group whose length decides with its least length.
BASE_KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
# A quick test that holds for every text with a match that is long enough.
_HINTS = {"assign": r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character class, what a candidate must match to be in it, and what one of its windows must
# reach: entropy in bits per character, and neighbours that words don't have.  The first
# class that fits counts; strings without a letter are in none, as numbers alone aren't secrets.
# About 99 % of random strings of ``WINDOW`` characters reach the limits of their class.
# Words and identifiers often reach the entropy too, but rarely have that many odd neighbours.
CLASSES = (
    ("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.8, 0),
    ("mixed case", r"^(?=.*[a-z])(?=.*[A-Z])", 3.5, 6),
    ("single case with digits", r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.3, 6),
    ("single case", r"[A-Za-z]", 3.1, 6),
)
# Each letter with those that often follow it in words (English, German, French, Spanish).
FOLLOWERS = (
    "abcdfghiklmnpqrstuvyz baeiloruy caehiklortu dadeiorsu eabcdefghilmnpqrstuvx faefilortu gaehiknrsu haeiortuw "
    "iabcdefglmnoprstvz jeou kel ladeilmoqstuy maeiopsu nacdefghiknoqstuv oabcdefgilmnoprstuvw paehiloprtuy qu "
    "racdegikmnorstuy sabcefghiklmopqstuw tacehiorstuyz uabcefijlmnprstvx vaei waehior xcpt yapst zaeu"
)
# Random-looking strings that are public by nature.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUID
    r"^sha(?:1|256|384|512)[-=]",                                                      # integrity digest
    r"(?i)0123456789|abcdefghijkl",                                                    # alphabets
    r"^(?:[a-z0-9]+[-_/]){3,}[a-z0-9]*$",                                              # slugs and paths
)

_BLOCK = 256
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# A letter or digit that rarely comes after the one before it.
_ODD = "(?i)" + "|".join(f"(?<={f[0]})[{''.join(c for c in _LETTERS if c not in f[1:])}0-9]" for f in FOLLOWERS.split()) + "|(?<=[0-9])[a-z]"


def _literal(pattern: str) -> Column:
    return F.lit(pattern)


def _with_positions(docs: DataFrame, name: str, pattern: str, hint: str, group: int = 0) -> DataFrame:
    """Add ``name``: all matches as structs of start, end (code points) and the text of ``group``.

    A match starts after the pieces of text and the matches before it.  Their
    lengths are added up in blocks, so the work stays in proportion to the matches.
    """
    found = F.col("text").rlike(hint)
    pick = lambda g: F.regexp_extract_all("text", _literal(pattern), F.lit(g))
    docs = docs.withColumn("_match", F.when(found, pick(0)))
    docs = docs.withColumn("_value", F.when(found, pick(group)) if group else F.col("_match"))
    docs = docs.withColumn("_gap", F.when(found, F.split("text", pattern, -1)))
    steps = F.expr("zip_with(slice(_gap, 1, size(_match)), _match, (g, m) -> struct(length(g) AS gap, length(m) AS size))")
    docs = docs.withColumn("_steps", steps)
    docs = docs.withColumn("_blocks", F.expr(f"CASE WHEN size(_steps) > 0 THEN transform(sequence(1, size(_steps), {_BLOCK}), b -> slice(_steps, b, {_BLOCK})) END"))
    docs = docs.withColumn("_bases", F.expr(
        "aggregate(_blocks, array(0), (sums, b) -> array_append(sums, element_at(sums, -1) + aggregate(b, 0, (n, s) -> n + s.gap + s.size)))"))
    docs = docs.withColumn("_ends", F.expr(
        f"flatten(transform(_blocks, (b, i) -> slice(aggregate(b, array(_bases[i]), (sums, s) -> array_append(sums, element_at(sums, -1) + s.gap + s.size)), 2, {_BLOCK})))"))
    spans = "coalesce(transform(_ends, (e, i) -> struct(e - length(_match[i]) AS start, e AS end, _value[i] AS value)), array())"
    return docs.withColumn(name, F.expr(spans)).drop("_match", "_value", "_gap", "_steps", "_blocks", "_bases", "_ends")


def _peak_entropy(candidate: str, odd: str) -> str:
    """Highest entropy of any ``WINDOW`` neighbouring characters of an ASCII string with ``odd`` odd neighbours or more.

    The window keeps a count per character, the sum of ``c * log2(c)`` and the number
    of odd neighbours.  A step changes two counts, hence two terms of the sum.
    Without such a window the result is negative.
    """
    term = lambda c: f"({c}) * log2(greatest({c}, 1))"
    moved = "transform(w.counts, (c, k) -> c + int(k = s.codes[i]) - int(i >= {0} AND k = s.codes[greatest(i - {0}, 0)]))".format(WINDOW)
    entering = f"w.counts[s.codes[i]] - int(i >= {WINDOW} AND s.codes[i] = s.codes[greatest(i - {WINDOW}, 0)])"
    leaving = f"w.counts[s.codes[greatest(i - {WINDOW}, 0)]]"
    total = (f"w.total + CASE WHEN i >= {WINDOW} THEN {term(leaving + ' - 1')} - {term(leaving)} ELSE 0D END"
             f" + {term(entering + ' + 1')} - {term(entering)}")
    strange = f"w.odd + s.odd[i] - CASE WHEN i >= {WINDOW - 1} THEN s.odd[i - {WINDOW - 1}] ELSE 0 END"
    step = f"named_struct('counts', {moved}, 'total', {total}, 'odd', {strange}, 'least', w.least)"
    kept = (f"named_struct('counts', n.counts, 'total', n.total, 'odd', n.odd, "
            f"'least', CASE WHEN i >= {WINDOW - 1} AND n.odd >= s.enough THEN least(n.least, n.total) ELSE n.least END)")
    walk = (f"aggregate(sequence(0, size(s.codes) - 1), named_struct('counts', array_repeat(0, 128), 'total', 0D, 'odd', 0, 'least', 1e9D), "
            f"(w, i) -> element_at(transform(array({step}), n -> {kept}), 1), w -> log2({WINDOW}) - w.least / {WINDOW})")
    string = (f"named_struct('codes', transform(split({candidate}, '(?!$)'), c -> ascii(c)), 'enough', {odd}, "
              f"'odd', transform(split(regexp_replace({candidate}, '{_ODD}', '!'), '(?!$)'), c -> int(c = '!')))")
    return f"element_at(transform(array({string}), s -> {walk}), 1)"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every whole text: ``(id, text, base_spans, spans)``.

    Spans are arrays of ``(start, rank, kind, end)`` in order of start and kind;
    positions count code points, the end is exclusive.  Base spans match a known
    format.  ``spans`` adds ``entropy``: strings of ``CANDIDATE`` in which some
    window is as random as keys of its character class are, unless a pattern in
    ``allowed`` matches them or a base span covers them.

    Null and empty texts have no spans.  Rows are handled one by one, so repeated
    rows, null ids and an empty table need no care; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    for kind, pattern, group, _ in BASE_KINDS:
        rows = _with_positions(rows, kind, pattern if kind != "hex" else "[0-9a-f]{16,}", _HINTS[kind], group)
    rows = _with_positions(rows, "candidates", CANDIDATE, CANDIDATE)
    base = [f"transform(filter({kind}, s -> length(s.value) >= {least}), s -> struct(s.start AS start, {rank} AS rank, '{kind}' AS kind, s.end AS end))"
            for rank, (kind, _, _, least) in enumerate(BASE_KINDS)]
    rows = rows.withColumn("base_spans", F.expr(f"array_sort(concat({', '.join(base)}))"))
    quoted = lambda pattern: "r'" + pattern + "'"
    by_class = lambda values: "CASE " + " ".join(f"WHEN v.value RLIKE {quoted(c[1])} THEN {value}" for c, value in zip(CLASSES, values)) + " END"
    limit, odd = by_class(f"{c[2]}D" for c in CLASSES), by_class(c[3] for c in CLASSES)
    known = " OR ".join(f"s.value RLIKE {quoted(p)}" for p in allowed) or "false"
    rows = rows.withColumn("candidates", F.expr(
        f"filter(candidates, s -> s.value RLIKE '[A-Za-z]' AND NOT ({known}) AND NOT exists(base_spans, b -> b.start <= s.start AND b.end >= s.end))"))
    added = (f"transform(filter(candidates, v -> {_peak_entropy('v.value', odd)} >= {limit}), "
             f"s -> struct(s.start AS start, {len(BASE_KINDS)} AS rank, 'entropy' AS kind, s.end AS end))")
    rows = rows.withColumn("spans", F.expr(f"CASE WHEN size(candidates) = 0 THEN base_spans ELSE array_sort(concat(base_spans, {added})) END"))
    return rows.select("id", "text", "base_spans", "spans")


def spans_text(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def redact(text: str, spans: str, mark: str = "[SECRET]") -> Column:
    """The column ``text`` with every span replaced by ``mark``; overlapping spans by one."""
    return F.expr(f"""CASE WHEN size({spans}) = 0 OR {text} IS NULL THEN {text} ELSE aggregate({spans},
        named_struct('at', 0, 'parts', cast(array() AS array<string>)),
        (w, s) -> named_struct('at', greatest(w.at, s.end), 'parts', CASE WHEN s.start < w.at THEN w.parts
            ELSE concat(w.parts, array(substring({text}, w.at + 1, s.start - w.at), '{mark}')) END),
        w -> concat(array_join(w.parts, ''), substring({text}, w.at + 1))) END""")
