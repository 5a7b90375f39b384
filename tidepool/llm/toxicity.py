"""Toxic documents by a subsequence string kernel and a support vector machine.

Kernel.  Two stretches of text are alike if they share subsequences of four letters.
The letters may have gaps between them, each skipped letter making the match count less.  So an
insult is still found with letters inserted, marks between them, or an ending of its own.

Learning.  Labels belong to documents, but an insult fills a few letters.  So the machine
learns from stretches: all stretches of a clean document are clean, and of a toxic one at
least the most suspicious stretch is toxic.  Which one that is, and which clean stretches
look worst, is settled anew with each fitted machine.  The first choice goes by how much
more often toxic documents contain a subsequence.

Nyström landmarks.  The kernel is evaluated against a few hundred stretches, and a linear
machine is fitted to these values.  Its result is a sum over landmarks, which is the same
as one weight for each subsequence.  With that table, scoring a text is a few
lookups for each letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.learning import fitted, held_out, in_batches, sigmoid, with_scores
from tidepool.workspace import read_table

#: Documents of each label that the machine learns from at most.
SAMPLE = 3000
#: Letters that a subsequence may span, what each skipped letter multiplies it with, and
#: places in a stretch at which subsequences begin.
REACH, DECAY, STRETCH = 6, 0.5, 10
STEPS = list(combinations(range(1, REACH), 3))
WEIGHTS = np.array([DECAY ** (last - 3) for _, _, last in STEPS], np.float32)
LANDMARKS, ROUNDS, RIDGE = 400, 5, 1.0

#: Letters are 1 to 26 in either case, and white space is 0.  Other letters' last bytes share 27 to 31.
#: Digits, marks and the first bytes of other letters are dropped.
BLANK = b" \t\n\x0b\x0c\r"
CODES = bytes(ascii_lowercase.index(chr(b).lower()) + 1 if chr(b) in ascii_lowercase + ascii_uppercase
              else 27 + b % 5 if 0x80 <= b < 0xC0 else 0 for b in range(256))
DROPPED = bytes(b for b in range(256) if CODES[b] == 0 and b not in BLANK)
#: Between texts, so that no stretch reaches from one to the next.
APART = bytes(STRETCH + REACH)


def letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts in one array, and where each text begins."""
    coded = [t.translate(CODES, DROPPED) for t in texts]
    sizes = np.array([len(t) + len(APART) for t in coded])
    return np.frombuffer(APART.join([*coded, b""]) + APART, np.uint8), np.cumsum(sizes) - sizes


def subsequences(codes: np.ndarray) -> list[np.ndarray]:
    """For each pattern of gaps, the number of the subsequence that begins at each place of the last axis."""
    codes = codes.astype(np.int32)
    count = codes.shape[-1] - REACH + 1
    first = codes[..., :count] << 15
    return [first | codes[..., a:a + count] << 10 | codes[..., b:b + count] << 5 | codes[..., c:c + count] for a, b, c in STEPS]


def stretch_scores(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The score of the stretch that begins at each place."""
    single = np.zeros(len(codes) + STRETCH, np.float64)
    for at in range(0, len(codes) - REACH + 1, 1 << 16):
        part = codes[at:at + (1 << 16) + REACH - 1]
        found = sum(w * table[s] for w, s in zip(WEIGHTS, subsequences(part), strict=True))
        single[at + 1:at + 1 + len(found)] = found
    total = np.cumsum(single)
    return total[STRETCH:] - total[:-STRETCH]


@dataclass
class ToxicityModel:
    """A weight for each subsequence, and how the worst stretch of a text becomes a probability."""
    table: np.ndarray
    slope: float
    shift: float

    def _stretches(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The letters, where each text begins, and the scores; none for stretches that begin between texts."""
        codes, starts = letters(texts)
        scores = stretch_scores(codes, self.table)
        scores[np.append(starts[1:], len(codes) - len(APART))[:, None] - np.arange(1, len(APART))] = -np.inf
        return codes, starts, scores

    def worst(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of each text's stretches, and the letters of that stretch."""
        found = []
        for some in in_batches(texts):
            codes, starts, scores = self._stretches(some)
            ends = [*starts[1:], len(codes) - len(APART)]
            at = np.array([a + np.argmax(scores[a:b]) for a, b in zip(starts, ends, strict=True)])
            found.append((scores[at], codes[at[:, None] + np.arange(STRETCH + REACH - 1)]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def score(self, texts: list[bytes]) -> np.ndarray:
        _, starts, scores = self._stretches(texts)
        return sigmoid(self.slope * np.maximum.reduceat(scores, starts) + self.shift)


def _contrast(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """For each subsequence without gaps, how clearly toxic documents hold it more often, in standard deviations."""
    held = np.zeros((2, 1 << 20), np.float32)
    there = np.zeros(1 << 20, bool)
    for text, label in zip(texts, labels, strict=True):
        found = subsequences(letters([text])[0])[0]
        there[found] = True
        held[label] += there
        there[found] = False
    toxic = labels.mean()
    both = held.sum(axis=0)
    return ((held[1] - both * toxic) / np.sqrt(both * toxic * (1 - toxic) + 1)).astype(np.float32)


def _machine(stretches: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Fits the machine to stretches labelled 0 or 1; returns a weight for each subsequence."""
    features = np.stack(subsequences(stretches), axis=1)  # stretch, pattern, place
    weights = np.repeat(WEIGHTS, features.shape[2])
    features = features.reshape(len(features), -1)
    chosen = np.concatenate([draw.permutation(np.flatnonzero(labels == v))[:LANDMARKS // 2] for v in (0, 1)])
    known = np.unique(features[chosen])
    column = np.full(1 << 20, len(known), np.int32)
    column[known] = np.arange(len(known))
    marks = np.zeros((len(known) + 1, len(chosen)), np.float32)
    np.add.at(marks, (column[features[chosen]], np.arange(len(chosen))[:, None]), weights)
    kernel = np.zeros((len(features), len(chosen)), np.float32)
    for at in range(0, len(features), 1024):
        for place, weight in enumerate(weights):
            kernel[at:at + 1024] += weight * marks[column[features[at:at + 1024, place]]]
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    inputs = np.column_stack([kernel @ root.astype(np.float32), np.ones(len(kernel), np.float32)])
    del kernel, features
    sides, each = 2 * labels - 1, 1 / np.bincount(labels)[labels]
    ridge = RIDGE * np.eye(inputs.shape[1]) / inputs.shape[0]
    ridge[-1, -1] = 1e-9
    found, active = np.zeros(inputs.shape[1]), np.ones(len(inputs), bool)
    for _ in range(50):  # Newton steps for the squared hinge loss
        slope, pull = ridge.copy(), np.zeros(len(ridge))
        for some in np.array_split(np.flatnonzero(active), 1 + len(inputs) // 2048):
            own = inputs[some].astype(np.float64)
            slope += (own * each[some, None]).T @ own
            pull += own.T @ (each[some] * sides[some])
        found = np.linalg.solve(slope, pull)
        last, active = active, sides * (inputs @ found.astype(np.float32)) < 1
        if (active == last).all() or not active.any():
            break
    table = np.zeros(1 << 20, np.float32)
    table[known] = marks[:-1] @ (root @ found[:-1])
    table[0] = 0
    return table


def _calibrated(table: np.ndarray, worst: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """A logistic curve over the worst stretches, with targets a little inside 0 and 1."""
    count = np.bincount(labels, minlength=2)
    target = np.where(labels == 1, (count[1] + 1) / (count[1] + 2), 1 / (count[0] + 2))
    spread, middle = max(worst.std(), 1e-9), worst.mean()
    inputs = np.column_stack([(worst - middle) / spread, np.ones(len(worst))])
    each, found = 1 / count[labels], np.zeros(2)
    for _ in range(100):
        now = sigmoid(inputs @ found)
        slope = (inputs * (each * now * (1 - now))[:, None]).T @ inputs + 1e-4 * np.eye(2)
        step = np.linalg.solve(slope, inputs.T @ (each * (target - now)) - 1e-4 * found)
        found += step / max(1, np.abs(step).max())
    return ToxicityModel(table, found[0] / spread, found[1] - found[0] * middle / spread)


def fit_texts(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Learns from texts labelled 0 or 1.  Without texts of both labels, every score is their mean or 0.5."""
    if len(set(labels.tolist())) < 2:
        mean = labels.mean() if len(labels) else 0.5
        return ToxicityModel(np.zeros(1 << 20, np.float32), 0.0, float(np.log((mean + 1e-6) / (1 - mean + 1e-6))))
    draw = np.random.default_rng(1)
    model = ToxicityModel(_contrast(texts, labels), 1.0, 0.0)
    clean = [letters([t])[0] for t, label in zip(texts, labels, strict=True) if not label]
    places = np.arange(STRETCH + REACH - 1)
    wrong = [np.stack([c[draw.integers(max(1, len(c) - len(places))) + places] for c in clean]) for _ in range(2)]
    for _ in range(ROUNDS):
        _, stretches = model.worst(texts)
        wrong.append(stretches[labels == 0])
        right, others = stretches[labels == 1], np.concatenate(wrong)
        model = ToxicityModel(_machine(np.concatenate([others, right]), np.repeat([0, 1], [len(others), len(right)]), draw), 1.0, 0.0)
    return _calibrated(model.table, model.worst(texts)[0], labels)


def fit_toxicity(docs: DataFrame, labels: DataFrame, each: int = SAMPLE) -> ToxicityModel:
    """Learns from at most ``each`` labelled documents of each kind (``labels``: ``doc_id``, ``toxic``)."""
    return fitted(docs, labels, "toxic", each, fit_texts)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``limit``, with all their columns.

    Null and empty texts are scored like any other; they hold no insult, so they stay.
    """
    name = next(f"toxicity{n}" for n in range(len(docs.columns) + 1) if f"toxicity{n}" not in docs.columns)
    return with_scores(docs, model.score, name).where(F.col(name) < limit).drop(name)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, by a machine that learned from the labels not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (with_scores(docs, model.score)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
