"""Document quality from passages, by attention-based multiple-instance learning.

Labels belong to whole documents, but junk may fill only some of their passages.  Each passage is
encoded by itself; a gated attention network, learned from the documents' labels alone, weighs the
passages; the weighted mean of their codes is scored.  A passage is described by how often kinds of
characters follow each other, which works alike in all languages.

The model is small and is fitted on a bounded sample of labelled documents; scoring runs where the
documents are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import texts

#: Kinds of bytes: each mark below is its own; then digits, lower case, upper case, outside ASCII, the rest.
_MARKS = " \n.,;:!?'\"-()[]{}<>|/\\*#%&$=_@+~"
_KIND = np.full(256, len(_MARKS) + 4, np.int32)
_KIND[[ord(c) for c in _MARKS]] = range(len(_MARKS))
_KIND[48:58], _KIND[97:123], _KIND[65:91], _KIND[128:] = (len(_MARKS) + n for n in range(4))
_KINDS = len(_MARKS) + 5
_SLICE = 500_000  # bytes of text whose passages are described at once


def passages(documents: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of every `size`-byte passage, and where each document's passages start.

    A document has one passage at least.
    """
    lengths = np.array([len(x) for x in documents])
    number = np.maximum(1, -(-lengths // size))
    starts = np.cumsum(number) - number
    kinds = _KIND[np.frombuffer(b"".join(documents), np.uint8)]
    place = np.arange(len(kinds)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(starts, lengths) + place // size
    inside = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * _KINDS + kinds[:-1]) * _KINDS + kinds[1:]
    count = np.bincount(pairs[inside], minlength=int(number.sum()) * _KINDS ** 2).reshape(-1, _KINDS ** 2)
    total = np.maximum(1, count.sum(axis=1, keepdims=True))
    return np.sqrt(count / total).astype(np.float32), starts


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the final score."""

    weights: dict[str, np.ndarray]
    passage_bytes: int

    def _encoded(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each passage's code, the two factors of its attention, and the attention before it is shared out."""
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["encode0"])
        look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
        return code, look, gate, (look * gate) @ w["attend"]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        code, look, gate, raw = self._encoded(x)
        raw = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        share = raw / np.add.reduceat(raw, starts)[owner]
        mean = np.add.reduceat(share[:, None] * code, starts)
        return {"owner": owner, "code": code, "look": look, "gate": gate, "share": share, "mean": mean,
                "score": _sigmoid(mean @ w["score"] + w["score0"])}

    def step(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss."""
        w, f = self.weights, self.forward(x, starts)
        wrong = (f["score"] - labels) / len(labels)
        back = (wrong[:, None] * w["score"])[f["owner"]]
        along = (f["code"] * back).sum(axis=1)
        raw = f["share"] * (along - np.add.reduceat(f["share"] * along, starts)[f["owner"]])
        gated = raw[:, None] * w["attend"]
        look = gated * f["gate"] * (1 - f["look"] ** 2)
        gate = gated * f["look"] * f["gate"] * (1 - f["gate"])
        code = (f["share"][:, None] * back + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {"score": f["mean"].T @ wrong, "score0": wrong.sum(), "attend": (f["look"] * f["gate"]).T @ raw,
                "look": f["code"].T @ look, "gate": f["code"].T @ gate, "encode": x.T @ code, "encode0": code.sum(axis=0)}

    def scores(self, documents: list[bytes]) -> np.ndarray:
        out, begin, size = [np.empty(0)], 0, 0
        for end, text in enumerate(documents, 1):
            size += len(text)
            if size >= _SLICE or end == len(documents):
                short = end if len(text) <= _SLICE else end - 1
                if begin < short:
                    out.append(self.forward(*passages(documents[begin:short], self.passage_bytes))["score"])
                if short < end:
                    out.append(self._long_score(text))
                begin, size = end, 0
        return np.concatenate(out)

    def _long_score(self, text: bytes) -> np.ndarray:
        """The score of one text, described piece by piece; attention sums are carried from piece to piece."""
        step = max(1, _SLICE // self.passage_bytes) * self.passage_bytes
        top, total, codes = -np.inf, 0.0, 0.0
        for at in range(0, len(text), step):
            code, _, _, raw = self._encoded(passages([text[at:at + step]], self.passage_bytes)[0])
            before, top = top, max(top, raw.max())
            share = np.exp(raw - top)
            total = total * np.exp(before - top) + share.sum()
            codes = codes * np.exp(before - top) + share @ code
        return _sigmoid((codes / total) @ self.weights["score"] + self.weights["score0"]).reshape(1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(documents: list[bytes], labels: np.ndarray, passage_bytes: int = 512, width: int = 24, rounds: int = 30,
        batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """Train by Adam on shuffled batches; the same input gives the same model."""
    draw = np.random.default_rng(7)
    shape = {"encode": (_KINDS ** 2, width), "encode0": (width,), "look": (width, width), "gate": (width, width),
             "attend": (width,), "score": (width,), "score0": ()}
    model = AttentionModel({k: np.asarray(draw.normal(0, 0.2, s), np.float32) for k, s in shape.items()}, passage_bytes)
    described = [passages([x], passage_bytes)[0].astype(np.float16) for x in documents]  # the sample stays in memory
    mean = {k: np.zeros(s, np.float32) for k, s in shape.items()}
    square = {k: np.zeros(s, np.float32) for k, s in shape.items()}
    n = 0
    for _ in range(rounds):
        order = draw.permutation(len(documents))
        for rows in (order[at:at + batch] for at in range(0, len(order), batch)):
            sizes = np.array([len(described[r]) for r in rows])
            n += 1
            for k, g in model.step(np.concatenate([described[r] for r in rows]).astype(np.float32),
                                   np.cumsum(sizes) - sizes, labels[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model.weights[k] = model.weights[k] - rate * (mean[k] / (1 - 0.9 ** n)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)
    model.weights = {k: np.asarray(v, np.float32) for k, v in model.weights.items()}
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 4_000) -> AttentionModel | None:
    """A model of `labels.quality` from at most `most_documents` labelled documents.

    The sample is taken by a hash of the id, so it is spread over the whole table.  None if there aren't
    documents with both labels to learn from.
    """
    known = labels.where(~held_out(labels["doc_id"])).where("doc_id is not null and quality in (0, 1)")
    chosen = (known.groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    sample = (docs.select(docs["doc_id"], docs["text"].cast("string")).join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).select("doc_id", "text", "label").toArrow().sort_by("doc_id"))
    label = np.array(sample["label"], np.float32)
    return fit(texts(sample["text"]), label) if 0 < label.sum() < len(label) else None


def quality_score(model: AttentionModel | None, text: Column) -> Column:
    """How likely label 1 is, from 0 to 1.

    Null and empty texts count as one empty passage.  Without a model every text scores 1, so that
    nothing is rejected on no evidence.
    """
    if model is None:
        return F.lit(1.0)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts(column)), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text.cast("string"))
