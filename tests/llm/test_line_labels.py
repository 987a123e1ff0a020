"""Line labels: both labels within one text, and decoding against all label sequences.

The texts are made up for the tests.
"""

import itertools
import random

import numpy as np
import pyarrow as pa

from switchboard.llm import line_quality


def test_a_text_that_joins_prose_and_navigation_gets_both_labels():
    rng = random.Random(6)
    words = "river stone mill boat evening market people coast lamp quay storm keeper".split()
    prose = lambda: "\n".join(" ".join(rng.choice(words) for _ in range(12)).capitalize() + "." for _ in range(rng.randrange(2, 9)))
    menu = lambda: "\n".join(" | ".join(rng.choice(words).upper() for _ in range(3)) + " #" for _ in range(rng.randrange(2, 9)))
    model = line_quality.train([(prose(), 1) for _ in range(60)] + [(menu(), 0) for _ in range(20)])
    for first, second, labels in ((prose, menu, (1, 0)), (menu, prose, (0, 1))):
        a, b = first(), second()
        lines = line_quality.measure(pa.array([f"{a}\n{b}"]))
        want = [labels[0]] * (a.count("\n") + 1) + [labels[1]] * (b.count("\n") + 1)
        assert model.decode(lines.features, lines.bounds).tolist() == want


def test_decoding_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(8)
    bounds = np.array([0, 5, 5, 6, 14, 17])
    model = line_quality.LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(17, 3))
    gain, want = features @ model.emission, []
    for begin, end in itertools.pairwise(bounds):
        score = lambda s: sum(gain[begin + i] * label for i, label in enumerate(s)) + sum(model.transition[pair] for pair in itertools.pairwise(s))
        want += max(itertools.product((0, 1), repeat=int(end - begin)), key=score)
    assert model.decode(features, bounds).tolist() == want
