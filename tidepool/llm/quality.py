"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is encoded.
A gated attention network gives each passage a weight, the weighted mean represents the
document, and a logistic layer scores it.  All layers are learned together from document
labels, so the network finds out by itself which passages decide.

A passage is described by how often kinds of characters follow each other and
by how much of it repeats itself.  This holds for any language and vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.learning import fitted, held_out, sigmoid, with_scores
from tidepool.workspace import read_table

#: Documents of each label that the network learns from at most.
SAMPLE = 2000
#: Bytes of a passage, and passages that are encoded at a time.
PASSAGE, TOGETHER = 512, 2048
ENCODED, GATES, STEPS, RATE, DECAY = 24, 12, 300, 0.02, 1e-3

#: Kinds of bytes, each a kind of its own; the rest is sorted below.
OWN = b" \n.,|!"
KINDS = 16
#: Fills the last passage of a text.
NOTHING = 15


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte in OWN:
        return OWN.index(byte)
    if byte >= 0x80:
        return 6 if byte < 0xC0 else 7
    if char in "aeiouy":
        return 8
    return 9 if char.islower() else 10 if char.isupper() else 11 if char.isdigit() else 12 if char in "-'\"():;?" else 13 if char.isprintable() else 14


KIND_OF = np.array([_kind(b) for b in range(256)], np.uint8)


def describe(text: bytes) -> np.ndarray:
    """A row for each passage of a text, one at least."""
    rows = []
    for at in range(0, max(len(text), 1), PASSAGE * TOGETHER):
        part = np.frombuffer(text[at:at + PASSAGE * TOGETHER], np.uint8)
        count = max(1, -(-len(part) // PASSAGE))
        data, kinds = np.zeros(count * PASSAGE, np.uint8), np.full(count * PASSAGE, NOTHING, np.uint8)
        data[:len(part)], kinds[:len(part)] = part, KIND_OF[part]
        kinds = kinds.reshape(count, PASSAGE).astype(np.int32)
        pairs = kinds[:, :-1] * KINDS + kinds[:, 1:] + np.arange(count, dtype=np.int32)[:, None] * KINDS**2
        often = np.bincount(pairs.ravel(), minlength=count * KINDS**2).reshape(count, -1).astype(np.float32)
        often[:, -1] = 0  # nothing after nothing
        size = np.maximum(often.sum(axis=1), 1)
        runs = np.lib.stride_tricks.sliding_window_view(data.reshape(count, PASSAGE), 4, axis=1)
        runs = np.sort(np.ascontiguousarray(runs).view("<u4")[..., 0], axis=1)
        different = 1 + (runs[:, 1:] != runs[:, :-1]).sum(axis=1)
        rows.append(np.column_stack([np.sqrt(often / size[:, None]), np.minimum(different / size, 1)]))
    return np.concatenate(rows).astype(np.float32)


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The descriptions of all texts' passages, and where each text begins."""
    described = [describe(t) for t in texts]
    sizes = np.array([len(d) for d in described])
    return np.concatenate(described), np.cumsum(sizes) - sizes


@dataclass
class QualityModel:
    """Encoder, attention and logistic layers, and the scale of the inputs."""
    middle: np.ndarray
    spread: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, inputs: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values for scaled inputs; ``scores`` has one for each text."""
        p = self.layers
        code = np.tanh(inputs @ p["encode"] + p["encode0"])
        value, gate = np.tanh(code @ p["value"]), sigmoid(code @ p["gate"])
        weight = (value * gate) @ p["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(inputs)]))
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        whole = np.add.reduceat(code * weight[:, None], starts)
        return {"code": code, "value": value, "gate": gate, "weight": weight, "bag": bag, "whole": whole,
                "scores": sigmoid(whole @ p["score"] + p["score0"])}

    def score(self, texts: list[bytes]) -> np.ndarray:
        inputs, starts = bags(texts)
        return self.forward((inputs - self.middle) / self.spread, starts)["scores"]


def _slopes(model: QualityModel, inputs: np.ndarray, starts: np.ndarray, labels: np.ndarray, each: np.ndarray) -> dict[str, np.ndarray]:
    """How the weighted log loss changes with each layer."""
    p, f = model.layers, model.forward(inputs, starts)
    miss = each * (f["scores"] - labels)
    whole = (miss[:, None] * p["score"])[f["bag"]]
    pull = (f["code"] * whole).sum(axis=1)
    pull = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, starts)[f["bag"]])
    gated = pull[:, None] * p["attend"]
    value = gated * f["gate"] * (1 - f["value"] ** 2)
    gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
    code = (f["weight"][:, None] * whole + value @ p["value"].T + gate @ p["gate"].T) * (1 - f["code"] ** 2)
    return {"encode": inputs.T @ code, "encode0": code.sum(axis=0), "value": f["code"].T @ value, "gate": f["code"].T @ gate,
            "attend": (f["value"] * f["gate"]).T @ pull, "score": f["whole"].T @ miss, "score0": miss.sum(keepdims=True)}


def fit_texts(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Learns from texts labelled 0 or 1.  With one label only, or none, scores lean to that label or are 0.5."""
    draw = np.random.default_rng(1)
    width = KINDS**2 + 1
    sizes = {"encode": (width, ENCODED), "encode0": (ENCODED,), "value": (ENCODED, GATES), "gate": (ENCODED, GATES),
             "attend": (GATES,), "score": (ENCODED,), "score0": (1,)}
    layers = {k: (draw.normal(size=s) / np.sqrt(s[0]) if k[-1] != "0" else np.zeros(s)).astype(np.float32) for k, s in sizes.items()}
    if len(set(labels.tolist())) < 2:
        layers["score"][:] = 0
        layers["score0"][:] = 10 * (2 * labels[0] - 1) if len(labels) else 0
        return QualityModel(np.zeros(width, np.float32), np.ones(width, np.float32), layers)
    inputs, starts = bags(texts)
    model = QualityModel(inputs.mean(axis=0), inputs.std(axis=0) + np.float32(0.02), layers)
    inputs = (inputs - model.middle) / model.spread
    each = (0.5 / np.bincount(labels)[labels]).astype(np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in layers.items()} for _ in range(2))
    for step in range(1, STEPS + 1):  # Adam
        for k, slope in _slopes(model, inputs, starts, labels, each).items():
            slope = slope + DECAY * layers[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            layers[k] -= (RATE * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, each: int = SAMPLE) -> QualityModel:
    """Learns from at most ``each`` labelled documents of each kind (``labels``: ``doc_id``, ``quality``)."""
    return fitted(docs, labels, "quality", each, fit_texts)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is, by a network that learned from the labels not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return (with_scores(docs, model.score)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
