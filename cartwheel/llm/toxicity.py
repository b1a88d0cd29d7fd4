"""Toxic passages: highest-scoring segments of token log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import utf8, words

PASSAGES = "id long, score double, n_words long, passages array<struct<start: long, stop: long, score: double>>"


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, stop, score)``, in one pass.

    No segment that overlaps another or could be extended to a higher score is
    returned, and every positive score lies in one.
    """
    total, found = 0.0, []  # (start, stop, sum before start, sum up to stop)
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, stack = i, before, []
        while True:
            while found and found[-1][2] >= low:
                stack.append(found.pop())
            if not found or found[-1][3] >= total:
                break
            start, _, low, _ = found.pop()
            stack = []
        found += reversed(stack)
        found.append((start, i + 1, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass
class ToxicityModel:
    """Token log-odds with the statistics that tell passages from chance.

    ``odds`` has the tokens that mark toxic texts; any other token scores
    ``other``, which is negative.  By chance, ``scale * n * exp(-rate * s)``
    passages score ``s`` or more in a clean text of ``n`` words.  ``slope`` and
    ``base`` turn the evidence of a text into a probability.
    """

    odds: dict[bytes, float] = field(default_factory=dict)
    other: float = -0.1
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    base: float = -30.0

    def passages(self, text: list[bytes]) -> list[tuple[int, int, float]]:
        """Maximal segments of the words of a text; stretches without marked tokens are passed over in one step."""
        hits = [(i, s) for i, s in enumerate(map(self.odds.get, text)) if s is not None]
        steps, last = [], -1
        for i, score in hits:
            steps += [(i - last - 1) * self.other, score]
            last = i
        return [(hits[a // 2][0], hits[(b - 1) // 2][0] + 1, s) for a, b, s in maximal_segments(steps)]

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """Sum, over the passages that are unlikely by chance, of how unlikely each is (in nats)."""
        chance = np.log(self.scale * max(1, n_words))
        return sum(max(0.0, self.rate * s - chance) for _, _, s in passages)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.base + self.slope * evidence, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Base and slope of a one-variable logistic regression, by Newton steps."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, prior: float = 0.1,
        min_z: float = 4.0, max_terms: int = 20_000, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``max_labelled`` of the labelled documents, chosen by a hash of their id.

    A token's log-odds compare how common it is in toxic and in other texts,
    once per text, both smoothed by the counts of all texts times ``prior`` (a
    Dirichlet prior).  Tokens whose log-odds are ``min_z`` standard errors above zero mark
    toxic texts; at most ``max_terms``, the surest, are kept.  Copies of a text
    count once.  Without toxic labels every text scores near zero.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id")).limit(max_labelled))
    texts = (docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id").select("text", "toxic"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[bytes, list[int]] = {}
            for data, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                for word in set(words(data)):
                    counts.setdefault(word, [0, 0])[bool(toxic)] += 1
            clean, toxic = zip(*counts.values()) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(clean, pa.int64()),
                                              pa.array(toxic, pa.int64())], ["term", "clean", "toxic"])

    terms = (texts.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
             .select("text", "toxic").mapInArrow(counted, "term binary, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))).persist()
    clean, toxic = (n or 0 for n in terms.agg(F.sum("clean"), F.sum("toxic")).first())
    if not clean or not toxic:
        terms.unpersist()
        return ToxicityModel()
    added, expected = prior * (clean + toxic), prior * (F.col("clean") + F.col("toxic"))
    in_toxic, in_clean = F.col("toxic") + expected, F.col("clean") + expected
    odds = (F.log(in_toxic / (toxic + added - in_toxic)) - F.log(in_clean / (clean + added - in_clean)))
    marked = (terms.select("term", "clean", "toxic", odds.alias("odds"),
                           (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
              .where(F.col("z") >= min_z).orderBy(F.desc("z"), "term").limit(max_terms).collect())
    terms.unpersist()
    model = ToxicityModel({bytes(r.term): r.odds for r in marked})
    if not marked:
        return model
    # Under chance, words come as in clean texts (with the prior's share of each marked one).
    share = np.array([(r.clean + prior * (r.clean + r.toxic)) / (clean + added) for r in marked])
    gain = np.array([r.odds for r in marked])
    low, high = 0.0, 50.0
    for _ in range(60):  # the rate at which the expected exponential score is one
        middle = (low + high) / 2
        grown = (share * np.exp(middle * gain)).sum() + (1 - share.sum()) * np.exp(middle * model.other)
        low, high = (middle, high) if grown < 1 else (low, middle)
    model.rate, model.scale = max(low, 1e-3), float(share.sum())
    known = score(texts, model, key="toxic", text="text").select("id", "n_words", "passages").collect()
    evidence = np.array([model.evidence(r.n_words, r.passages) for r in known])
    model.base, model.slope = _logistic(evidence, np.array([float(r.id > 0) for r in known]))
    return model


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score, n_words, passages`` of each document; a null text is an empty one.

    Passages are given in words from ``start`` up to ``stop``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            scores, sizes, passages = [], [], []
            for data in utf8(batch.column(1)):
                found = words(data)
                passages.append(model.passages(found))
                sizes.append(len(found))
                scores.append(model.probability(model.evidence(len(found), passages[-1])))
            named = [[dict(zip(("start", "stop", "score"), p)) for p in found] for found in passages]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(sizes, pa.int64()), pa.array(named, kind)],
                                             ["id", "score", "n_words", "passages"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(run, PASSAGES)
