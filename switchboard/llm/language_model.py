"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from switchboard.llm.words import blocks, text_buffers, with_id

SPAN = 64    # bytes the network reads at once, from a state of zero
HIDDEN = 6   # units per direction
BATCH = 2048

_ascii_letter = re.compile("[A-Za-z]")


@dataclass
class Network:
    """Weights; the first axis of the recurrent ones is the reading direction.

    Units come before rows in every array, so that each gate is one block of memory.
    """

    labels: list[str]
    inputs: np.ndarray     # (2, 3 * hidden, 256): update gate, reset gate, candidate
    recurrent: np.ndarray  # (2, 3 * hidden, hidden)
    output: np.ndarray     # (labels, 2 * hidden)
    bias: np.ndarray       # (labels, 1)

    @classmethod
    def random(cls, labels: list[str], seed: int = 0) -> Network:
        draw = lambda *shape: np.random.default_rng(seed).normal(0, 0.3, shape).astype(np.float32)
        return cls(labels, draw(2, 3 * HIDDEN, 256), draw(2, 3 * HIDDEN, HIDDEN), draw(len(labels), 2 * HIDDEN),
                   np.zeros((len(labels), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def read(self, spans: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States at every position, both directions one above the other: ``(SPAN, 2 * hidden, rows)``."""
        n, size = spans.shape
        states = np.empty((size, 2 * HIDDEN, n), np.float32)
        h = np.zeros((2, HIDDEN, n), np.float32)
        x = np.empty((2, 3 * HIDDEN, n), np.float32)
        columns = np.ascontiguousarray(spans.T, np.intp)
        for t in range(size):
            for side, column in ((0, columns[t]), (1, columns[size - 1 - t])):
                np.take(self.inputs[side], column, 1, x[side], "clip")
            fed = self.recurrent @ h
            gate = x[:, :2 * HIDDEN] + fed[:, :2 * HIDDEN]
            gate *= 0.5
            np.tanh(gate, gate)
            gate *= 0.5
            gate += 0.5
            new = gate[:, HIDDEN:] * fed[:, 2 * HIDDEN:]
            new += x[:, 2 * HIDDEN:]
            np.tanh(new, new)
            if trace is not None:
                trace.append((h, gate[:, :HIDDEN], gate[:, HIDDEN:], fed[:, 2 * HIDDEN:], new))
            h = h - new
            h *= gate[:, :HIDDEN]
            h += new
            states[t, :HIDDEN] = h[0]
            states[size - 1 - t, HIDDEN:] = h[1]
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of every label at every position: ``(SPAN, labels, rows)``."""
        scores = self.output @ states
        scores += self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, spans: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        n, size = spans.shape
        trace: list = []
        states = self.read(spans, trace)
        error = self.label(states)
        error[:, targets, np.arange(n)] -= 1
        error *= (spans.T != 0)[:, None] / np.float32(max(1, (spans != 0).sum()))
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        d_states = self.output.T @ error
        carried = np.zeros((2, HIDDEN, n), np.float32)
        for t in reversed(range(size)):
            before, update, reset, recalled, new = trace[t]
            d_h = carried + np.stack((d_states[t, :HIDDEN], d_states[size - 1 - t, HIDDEN:]))
            d_new = d_h * (1 - update) * (1 - new * new)
            d_gate = np.concatenate((d_h * (before - new) * update * (1 - update), d_new * recalled * reset * (1 - reset)), 1)
            d_fed = np.concatenate((d_gate, d_new * reset), 1)
            d_recurrent += d_fed @ before.transpose(0, 2, 1)
            for side, column in ((0, t), (1, size - 1 - t)):
                read = np.zeros((n, 256), np.float32)
                read[np.arange(n), spans[:, column]] = 1
                d_inputs[side] += np.concatenate((d_gate[side], d_new[side])) @ read
            carried = d_h * update + self.recurrent.transpose(0, 2, 1) @ d_fed
        return [d_inputs, d_recurrent, (error @ states.transpose(0, 2, 1)).sum(0), error.sum((0, 2))[:, None]]


def cut_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of ``SPAN`` bytes, the last one filled with zeros, and each row's text."""
    rows = -(-np.diff(offsets) // SPAN)
    owner = np.repeat(np.arange(len(rows)), rows)
    start = offsets[owner] + SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows))
    at = start[:, None] + np.arange(SPAN)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], 0), owner


def train(samples: list[tuple[str, str]], passes: int = 6, rate: float = 0.02, seed: int = 0) -> Network | None:
    """Fit a network to ``(text, label)`` pairs; None without any text."""
    samples = sorted(s for s in samples if s[0] and s[1] is not None)
    if not samples:
        return None
    labels = sorted({label for _, label in samples})
    spans, owner = cut_spans(*text_buffers(pa.array([text for text, _ in samples])))
    targets = np.array([labels.index(label) for _, label in samples])[owner]
    short = np.random.default_rng(seed).integers(3, 3 * SPAN, len(spans))  # a third are cut off, as short texts are
    spans = np.where(np.arange(SPAN) < short[:, None], spans, 0).astype(np.uint8)
    network = Network.random(labels, seed)
    weights = network.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    random, step, size = np.random.default_rng(seed), 0, 256
    total = passes * -(-len(spans) // size)
    for _ in range(passes):
        order = random.permutation(len(spans))
        for first in range(0, len(order), size):
            rows = order[first:first + size]
            step += 1
            pace = rate * min(1.0, 2 * (1 - (step - 1) / total))
            for w, g, m, s in zip(weights, network.gradients(spans[rows], targets[rows]), mean, square):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return network


def sample_texts(labelled: DataFrame, text_col: str, label_col: str, per_label: int, length: int = 192) -> list[tuple[str, str]]:
    """An excerpt of ``length`` characters from anywhere in ``per_label`` texts of each label.

    Texts are drawn by a hash of their content; copies count once.  At most
    ``per_label`` excerpts per label reach the driver.
    """
    text = F.col(text_col).cast("string")
    excerpts = (labelled.select(text.alias("text"), F.col(label_col).cast("string").alias("label"))
                .where("label IS NOT NULL AND text <> ''")
                .selectExpr("xxhash64(text) AS h", "label",
                            f"substring(text, 1 + int(pmod(xxhash64(text, 1), greatest(1, length(text) - {length}))), {length}) AS text"))
    ranked = excerpts.selectExpr("text", "label", "dense_rank() OVER (PARTITION BY label ORDER BY h) AS place")
    rows = ranked.where(f"place <= {per_label}").distinct().collect()
    return [(row.text, row.label) for row in rows]


def predict(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Label whole texts: ``(id, lang_pred, score)``, and ``text`` if ``keep_text`` is set.

    The network gives every byte position of a text a probability per label; the
    label with the highest mean over all positions wins, and the mean is its
    score.  Null texts, texts without a letter, and all texts when there is no
    network are ``und`` with score 0.  Rows are handled one by one, so repeated
    rows, null ids and an empty table need no care; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 20):
            texts = block.column("text")
            lettered = np.array([bool(t) and bool(_ascii_letter.search(t) or any(map(str.isalpha, t))) for t in texts.to_pylist()])
            if network is None:
                lettered[:] = False
                means = np.zeros((len(texts), 1))
            else:
                data, offsets = text_buffers(texts)
                spans, owner = cut_spans(data, offsets)
                sums = np.zeros((len(spans), len(network.labels)))
                for first in range(0, len(spans), BATCH):
                    part = spans[first:first + BATCH]
                    found = network.label(network.read(part))
                    if not part[:, -1].all():
                        found *= (part.T != 0)[:, None]
                    sums[first:first + BATCH] = found.sum(0).T
                means = np.stack([np.bincount(owner, column, len(texts)) for column in sums.T], 1)
                means /= np.maximum(means.sum(1, keepdims=True), 1e-9)
            best = means.argmax(1)
            names = network.labels if network else ["und"]
            yield pa.record_batch({"id": block.column("id"), "lang_pred": pa.array([names[i] if ok else "und" for i, ok in zip(best, lettered)]),
                                   "score": pa.array(np.where(lettered, np.clip(means.max(1), 0, 1), 0.0)),
                                   **({"text": texts} if keep_text else {})})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, with_id(source, "lang_pred string, score double" + ", text string" * keep_text))
