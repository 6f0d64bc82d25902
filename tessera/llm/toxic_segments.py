"""Toxicity by maximum-scoring segments.

Terms (runs of letters and digits, A-Z lower-cased) get log-odds of occurring in toxic rather than clean
documents, under a Dirichlet prior proportional to their overall frequency. A term whose log-odds stay positive
after subtracting their uncertainty keeps that lower bound as its score; every other term costs a little.
One linear scan finds all maximal segments of positive sum, so a toxic passage stands out in a long text.

The best segment of clean text follows an extreme-value law whose level grows with the logarithm of
the length. Each segment is measured against that law, and the surprise summed over the document is
turned into a probability by a logistic fit on the training documents.

NULL and empty texts have no segment and get the score of a clean document. Without labels of both
kinds every document scores 0. Rows are judged one by one, so repeated rows do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import IN_TERM, TextBlock, chain, mix, text_blocks

#: Upper bound on the labelled documents that a fit learns from; it also bounds the size of the term table.
MAX_TRAINING_ROWS = 100_000
TERM_COST = 0.05


def segments(positions: np.ndarray, gains: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments of positive sum: (first position, last position, score).

    ``positions`` are the indexes of the scoring terms in ascending order and ``gains`` their scores;
    each term between them costs ``cost``. Every scoring term is merged at most once.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, last, sum before the segment, sum after it
    for at, gain, before in zip(positions.tolist(), gains.tolist(),
                                (np.cumsum(gains) - gains - cost * (positions - np.arange(len(positions)))).tolist()):
        first, left, right = at, before, before + gain
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k -= 1
            if k < 0 or stack[k][3] >= right:
                break
            first, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, at, left, right))
    return [(first, last, right - left) for first, last, left, right in stack]


@dataclass
class SegmentModel:
    """Scored terms (sorted hashes), the law of clean text and the logistic calibration."""

    hashes: np.ndarray
    gains: np.ndarray
    decay: float = 1.0
    level: float = 0.0
    slope: float = 0.0
    intercept: float = -30.0

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: summed surprise of its segments, best segment score and number of terms."""
        out = []
        for block in text_blocks(texts):
            starts, ends, owner = block.words(IN_TERM)
            total, best = np.zeros(block.size), np.zeros(block.size)
            length = np.bincount(owner, minlength=block.size)
            if len(self.hashes) and len(starts):
                hashes = block.hashes(starts, ends, fold_case=True)
                found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                hits = np.flatnonzero(self.hashes[found] == hashes)
                firsts = np.concatenate([[0], np.cumsum(length)])
                cuts = np.searchsorted(owner[hits], np.arange(block.size + 1))
                for text in np.flatnonzero(np.diff(cuts)):
                    own = hits[cuts[text] : cuts[text + 1]]
                    parts = segments(own - firsts[text], self.gains[found[own]], TERM_COST)
                    scores = np.array([part[2] for part in parts])
                    best[text] = scores.max()
                    floor = self.level + np.log(length[text] + 1.0)
                    total[text] = np.maximum(self.decay * scores - floor, 0).sum() + min(0.0, (self.decay * scores - floor).max())
            out.append((total, best, length))
        if not out:
            return np.zeros(0), np.zeros(0), np.zeros(0)
        return tuple(np.concatenate(column) for column in zip(*out))

    def probability(self, texts: pa.Array) -> pa.Array:
        total, best, _ = self.surprise(texts)
        odds = np.where(best > 0, self.intercept + self.slope * total, -30.0)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """The distinct term hashes of each text."""
    offsets, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        starts, ends, owner = block.words(IN_TERM)
        hashes = block.hashes(starts, ends, fold_case=True)
        _, first = np.unique(chain(hashes, mix(owner.astype(np.uint64))), return_index=True)
        first.sort()
        values.append(hashes[first].view(np.int64))
        offsets.append(offsets[-1][-1] + np.cumsum(np.bincount(owner[first], minlength=block.size)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), pa.array(np.concatenate(values)))


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic fit by Newton steps."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS,
        certainty: float = 2.5) -> SegmentModel:
    """Learns term scores and the calibration from the texts of at most ``max_rows`` labels.

    The labels are chosen by a hash of ``doc_id``. As their number is bounded they are broadcast, so no
    text is shuffled.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    toxic = F.sum("label").alias("toxic")
    sizes = rows.agg(F.count("*").alias("rows"), toxic).first()
    n_toxic, n_clean = sizes.toxic or 0, sizes.rows - (sizes.toxic or 0)
    if not n_toxic or not n_clean:
        return SegmentModel(np.zeros(0, np.uint64), np.zeros(0))
    terms = (rows.select("label", F.explode(F.arrow_udf(_distinct_terms, "array<bigint>")("text")).alias("term"))
             .groupBy("term").agg(F.count("*").alias("docs"), toxic))
    # Terms are compared by their share of all terms of a class, so that longer documents weigh no more.
    totals = rows.select("label", F.size(F.arrow_udf(_distinct_terms, "array<bigint>")("text")).alias("n")).agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("all")).first()
    share = totals["toxic"] / max(totals["all"], 1)
    a, b = F.col("toxic") + share, F.col("docs") - F.col("toxic") + (1 - share)
    odds = F.log(a / b) - float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    scored = (terms.where("toxic > 1").withColumn("gain", odds - certainty * F.sqrt(1 / a + 1 / b))
              .where("gain > 0").select("term", "gain").toPandas())
    hashes = scored["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = SegmentModel(hashes[order], scored["gain"].to_numpy(float)[order])
    return _calibrated(model, rows)


def _calibrated(model: SegmentModel, rows: DataFrame) -> SegmentModel:
    def measured(texts: pa.Array) -> pa.Array:
        _, best, length = model.surprise(texts)
        return pa.StructArray.from_arrays([pa.array(best), pa.array(length.astype(float))], names=["best", "length"])

    sample = rows.select("label", F.arrow_udf(measured, "struct<best: double, length: double>")("text").alias("m"))
    sample = sample.select("label", "m.*").toPandas()
    clean = sample[(sample.label == 0) & (sample.best > 0)]
    if len(clean) > 1:
        # Method of moments for P(best < s) = exp(-K n exp(-decay s)) over the clean texts with a segment.
        model.decay = float(np.clip(np.pi / np.sqrt(6) / max(clean.best.std(), 1e-3), 0.5, 3.0))
        model.level = float((model.decay * clean.best - np.log(clean.length + 1)).mean() - np.euler_gamma)
    else:
        model.level = -float(np.log(sample.length + 1).mean())
    total = model.decay * sample.best - model.level - np.log(sample.length + 1)
    seen = (sample.best > 0).to_numpy()
    model.slope, model.intercept = _logistic(total[seen].to_numpy(), sample.label[seen].to_numpy(float))
    return model


def score(model: SegmentModel, text: str = "text") -> Column:
    """The probability that a text is toxic."""
    return F.arrow_udf(model.probability, "double")(F.col(text))
