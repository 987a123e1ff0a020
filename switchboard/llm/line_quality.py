"""Document quality by labelling lines with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from switchboard.llm.words import Words, blocks, fingerprints, mix, split_words, with_id

SYMBOLS = b"#*$%&|<>"
FEATURES = ("always", "symbols per character", "capitals per letter", "digits per character", "words up to 20",
            "mean word length up to 12", "ends like a sentence", "repeats an earlier line", "repeated words")
SEQUENCE = 64     # lines that the field is trained on together
HASH_GROUPS = 64  # groups of labelled ids that are ranked on their own first


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


_symbol, _digit, _upper = _table(SYMBOLS), _table(b"0123456789"), _table(bytes(range(65, 91)))
_lower, _closing = _table(bytes(range(97, 123))), _table(b".!?:;\"')")
_character = np.arange(256) & 0xC0 != 0x80  # bytes that begin a character


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def _seen_before(owner: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries equal to an earlier one of the same owner, and entries with any equal."""
    keys = prints ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_equal[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return earlier, any_equal


@dataclass
class Lines:
    """Counts per text, and the features of the lines that have a word."""

    words: Words
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    bounds: np.ndarray    # index of each text's first line
    size: np.ndarray      # words per line
    features: np.ndarray  # (lines, features)


def measure(texts: pa.Array) -> Lines:
    """Everything the rules and the labelling need, for whole texts."""
    words = split_words(texts)
    data, n_texts = words.data, len(words.texts) - 1
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] += 1
    np.subtract.at(in_word, words.ends, 1)
    letters = _character[data] & (np.cumsum(in_word[:-1], dtype=np.int8) > 0)

    at, prints = words.windows(3)
    _, again = _seen_before(words.owners(at), prints)
    step = np.zeros(len(words.hashes) + 3, np.int64)
    np.add.at(step, at[again], 1)
    np.subtract.at(step, at[again] + 3, 1)
    repeated = np.cumsum(step)[:len(words.hashes)] > 0

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((words.texts[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    first_word = np.searchsorted(words.starts, np.append(starts, len(data)))
    filled = np.flatnonzero(np.diff(first_word) > 0)
    starts, ends, size = starts[filled], ends[filled], np.diff(first_word)[filled]
    owner = np.searchsorted(words.texts, starts, "right") - 1
    earlier, _ = _seen_before(owner, fingerprints(data, starts, ends))

    per_line = lambda mask: np.append(0, np.cumsum(mask, dtype=np.int64))[ends] - np.append(0, np.cumsum(mask, dtype=np.int64))[starts]
    chars = np.maximum(per_line(letters), 1)
    upper, lower = per_line(_upper[data]), per_line(_lower[data])
    last = words.ends[first_word[filled] + size - 1] - 1
    features = np.stack((np.ones(len(size)), per_line(_symbol[data]) / chars, upper / np.maximum(upper + lower, 1),
                         per_line(_digit[data]) / chars, np.minimum(size, 20) / 20, np.minimum(chars / np.maximum(size, 1), 12) / 12,
                         _closing[data[last]], earlier,
                         np.diff(np.append(0, np.cumsum(repeated))[np.stack((first_word[filled], first_word[filled] + size), 1)], axis=1)[:, 0] / np.maximum(size, 1)), 1)
    return Lines(words, _sums(letters, words.texts), _sums(_symbol[data], words.texts), np.bincount(owner[earlier], minlength=n_texts),
                 _sums(repeated, words.bounds), np.searchsorted(owner, np.arange(n_texts + 1)), size, features)


@dataclass
class LineModel:
    """Weights of the label "content" against "boilerplate", and of label pairs on neighbouring lines."""

    emission: np.ndarray    # (features,)
    transition: np.ndarray  # (2, 2)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The most probable label sequence of each text, by Viterbi's algorithm; 1 is content.

        All texts advance together, a line at a time, the longest ones last.
        """
        gain = features @ self.emission
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        begin, length = bounds[:-1][order], length[order]
        came_from = np.zeros((len(gain), 2), np.int8)
        labels = np.zeros(len(gain), np.int8)
        best = np.zeros((len(length), 2))
        active = int((length > 0).sum())
        best[:active, 1] = gain[begin[:active]]
        for t in range(1, int(length.max(initial=0))):
            active = int(np.searchsorted(-length, -t, "left"))
            paths = best[:active, :, None] + self.transition
            came_from[begin[:active] + t] = paths.argmax(1)
            best[:active] = paths.max(1)
            best[:active, 1] += gain[begin[:active] + t]
        for t in range(int(length.max(initial=0)) - 1, -1, -1):
            active = int(np.searchsorted(-length, -t, "left"))
            rows = begin[:active] + t
            ends = length[:active] == t + 1
            following = np.minimum(rows + 1, len(gain) - 1)
            labels[rows] = np.where(ends, best[:active].argmax(1), came_from[following, labels[following]])
        return labels


def train(samples: list[tuple[str, int]], steps: int = 250, rate: float = 0.2) -> LineModel | None:
    """Fit the field to ``(text, quality)`` pairs, by gradient ascent on the likelihood.

    Lines of a good text count as content and those of a bad one as boilerplate.  The
    texts are joined in random order and cut into sequences of lines, so the field
    sees both labels, and changes between them, in one sequence; all lines of all
    samples take part.  None without any line, or with one class.
    """
    samples = sorted((text, int(quality)) for text, quality in samples if text)
    lines = measure(pa.array([text for text, _ in samples], pa.string()))
    length, good = np.diff(lines.bounds), np.array([quality for _, quality in samples], np.int64)
    n_lines = np.bincount(good, length, 2)
    if not n_lines.all():
        return None
    # Texts of the quality with fewer lines are repeated until both labels are about equally common.
    order = np.repeat(np.arange(len(samples)), np.rint(n_lines.max() / n_lines).astype(np.int64)[good])
    order = np.random.default_rng(7).permutation(order)
    at = np.concatenate([np.arange(lines.bounds[i], lines.bounds[i + 1]) for i in order])
    quality = np.repeat(good[order], length[order])
    inside = (np.arange(-(-len(at) // SEQUENCE) * SEQUENCE) < len(at)).reshape(-1, SEQUENCE)
    filled = lambda values: np.append(values, np.zeros(inside.size - len(values), np.int64)).reshape(inside.shape)
    x, target = lines.features[filled(at)] * inside[..., None], filled(quality)
    follows = inside[:, 1:]
    wanted = np.array([[((target[:, :-1] == a) & (target[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)]) / inside.sum()
    model = LineModel(np.zeros(x.shape[2]), np.zeros((2, 2)))
    theta = [model.emission, model.transition]
    mean, square = [np.zeros_like(p) for p in theta], [np.zeros_like(p) for p in theta]
    for step in range(1, steps + 1):
        scores = np.stack((np.zeros(x.shape[:2]), x @ model.emission), 2)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, SEQUENCE):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.transition, 1) + scores[:, t]
            ahead[:, t] = np.where(inside[:, t, None], new, ahead[:, t - 1])
        for t in range(SEQUENCE - 2, -1, -1):
            new = np.logaddexp.reduce(model.transition + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(inside[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)[:, None]
        content = np.exp(ahead[..., 1] + back[..., 1] - total) * inside
        pairs = np.exp(ahead[:, :-1, :, None] + model.transition + (scores + back)[:, 1:, None] - total[..., None, None]) * follows[..., None, None]
        slopes = (np.einsum("ntf,nt->f", x, target - content) / inside.sum() - 0.00005 * model.emission,
                  wanted - pairs.sum((0, 1)) / inside.sum() - 0.00005 * model.transition)
        for p, g, m, s in zip(theta, slopes, mean, square):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str = "doc_id", text_col: str = "text",
                    quality_col: str = "quality", longest: int = 20_000) -> list[tuple[str, int]]:
    """At most ``per_class`` labelled texts of each quality, drawn by a hash of their id.

    Texts over ``longest`` characters are left out of training, to bound the sample.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(quality_col).cast("int").alias("quality")).where("quality IN (0, 1)").distinct()
    known = known.withColumn("h", F.xxhash64("id"))
    rank = "row_number() OVER (PARTITION BY quality, {} ORDER BY h, id) AS place"
    lowest = known.selectExpr("*", rank.format(f"pmod(h, {HASH_GROUPS})")).where(f"place <= {2 * per_class}").drop("place")
    chosen = lowest.selectExpr("id", "quality", rank.format("0")).where(f"place <= {2 * per_class}").drop("place")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(f"length(text) BETWEEN 1 AND {longest}")
    found = texts.join(F.broadcast(chosen), "id").selectExpr(  # at most four ids per text wanted of a class
        "text", "quality", "row_number() OVER (PARTITION BY quality ORDER BY xxhash64(id), text) AS place")
    return [(row.text, row.quality) for row in found.where(f"place <= {per_class}").collect()]


def judge(docs: DataFrame, model: LineModel | None, id_col: str = "doc_id", text_col: str = "text", content_share: float = 0.5) -> DataFrame:
    """Counts, base rules and the field's verdict for every whole text.

    Returns ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, content_share, kept)``.  A text fails the base rules with fewer
    than 50 words, or if over half of them lie in three-word sequences that it
    repeats.  Any other is kept if lines labelled as content hold at least
    ``content_share`` of its words; without a model all of them count as content.

    Null and empty texts have no words and fail.  Rows are handled one by one, so
    repeated rows, null ids and an empty table need no care; other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 2 << 20):
            lines = measure(block.column("text"))
            n_words = lines.words.counts()
            content = model.decode(lines.features, lines.bounds) if model else np.ones(len(lines.size))
            share = _sums(lines.size * content, lines.bounds) / np.maximum(n_words, 1)
            failed = (n_words < 50) | (100 * lines.n_repeat_words > 50 * n_words)
            yield pa.record_batch({"id": block.column("id"), **{name: pa.array(np.asarray(values, np.int64)) for name, values in (
                ("n_words", n_words), ("word_chars", lines.word_chars), ("n_symbols", lines.n_symbols),
                ("n_dup_lines", lines.n_dup_lines), ("n_repeat_words", lines.n_repeat_words))},
                "base_failed": pa.array(failed), "content_share": pa.array(share), "kept": pa.array(~failed & (share >= content_share))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, with_id(source, "n_words long, word_chars long, n_symbols long, "
                                  "n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"))
