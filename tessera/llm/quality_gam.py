"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature is cut into bins. Cyclic boosting visits the features in turn and fits a shallow tree on
one feature's bins to the current gradients; the trees of a feature add up to one lookup table. The
strongest feature pairs then get two-dimensional tables in the same way. Scoring a document is a sum of
table entries, and every table can be read as the effect of its feature.

The features are ratios of counts over the whole text, never its id, source or language. NULL and empty
texts have all-zero features and are scored like any other. Without usable labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import text_blocks
from tessera.llm.text_measures import measure

#: Upper bound on the labelled rows that a fit brings to the driver, as feature vectors.
MAX_TRAINING_ROWS = 50_000
MAX_BINS = 32

FEATURES = ("log_words", "word_length", "distinct", "repeated", "stutters", "duplicate_lines", "words_per_line",
            "capitals", "digits", "punctuation", "symbols", "end_marks", "wide")


def _features(texts: pa.Array) -> pa.Array:
    rows = [np.zeros((0, len(FEATURES)), np.float32)]
    for block in text_blocks(texts):
        m = measure(block)
        words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
        lines, letters = np.maximum(m["n_lines"], 1), np.maximum(m["n_upper"] + m["n_lower"], 1)
        rows.append(np.stack([
            np.log1p(m["n_words"]), m["word_chars"] / words, m["n_distinct_words"] / words,
            m["n_repeat_words"] / words, m["n_stutters"] / words, m["n_dup_lines"] / lines, m["n_words"] / lines,
            m["n_upper"] / letters, m["n_digits"] / chars, m["n_punctuation"] / chars, m["n_symbols"] / words,
            m["n_end_marks"] / words, m["n_wide"] / chars], axis=1).astype(np.float32))
    table = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32()),
                                    pa.array(table.ravel(), pa.float32()))


def features(text: str) -> Column:
    """The feature vector of a text column, an array of floats in the order of ``FEATURES``."""
    return F.arrow_udf(_features, "array<float>")(F.col(text))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a lookup table per feature and per interacting pair, and a calibrated intercept."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(gradient, hessian):
    return gradient**2 / (hessian + 1.0)


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values, spread over the bins, of the best tree of this depth on binned gradient sums."""
    if depth and len(gradient) > 1:
        left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(hessian)[:-1]
        gains = _gain(left_g, left_h) + _gain(gradient.sum() - left_g, hessian.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(gradient.sum(), hessian.sum()) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], hessian[:cut], depth - 1),
                                   _tree(gradient[cut:], hessian[cut:], depth - 1)])
    return np.full(len(gradient), gradient.sum() / (hessian.sum() + 1.0))


def _pair_tree(gradient: np.ndarray, hessian: np.ndarray) -> tuple[np.ndarray, float]:
    """A depth-two tree that splits one feature, then the other on each side; and its gain."""
    best, found = np.zeros_like(gradient), 0.0
    for flip in (False, True):
        g, h = (gradient.T, hessian.T) if flip else (gradient, hessian)
        for cut in range(1, len(g)):
            parts = [_tree(g[side].sum(0), h[side].sum(0), 1) for side in (slice(0, cut), slice(cut, None))]
            sides = [(g[:cut].sum(0), h[:cut].sum(0)), (g[cut:].sum(0), h[cut:].sum(0))]
            gain = sum(float((2 * v * a - v**2 * (b + 0.01)).sum()) for v, (a, b) in zip(parts, sides))
            if gain > found:
                tree = np.concatenate([np.tile(parts[0], (cut, 1)), np.tile(parts[1], (len(g) - cut, 1))])
                best, found = (tree.T if flip else tree), gain
    return best, found


def fit(rows: np.ndarray, labels: np.ndarray, cycles: int = 150, pair_count: int = 5, pair_cycles: int = 20,
        rate: float = 0.15) -> AdditiveModel:
    """Boosts the per-feature tables in cycles, then the tables of the pairs that explain most of the rest."""
    width = len(FEATURES)
    if len(rows) == 0:
        return AdditiveModel([np.zeros(0)] * width, [np.zeros(1)] * width, {}, 0.0)
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, MAX_BINS + 1)[1:-1])) for i in range(width)]
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], {}, float(np.log(share / (1 - share))))
    bins = model.bins(rows)
    total = np.full(len(rows), model.intercept)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, labels - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(cycles):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*sums(bins[:, i], len(table)), depth=2)
            table += step
            total += step[bins[:, i]]

    def flat(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        return bins[:, i] * shape[1] + bins[:, j], shape

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        index, shape = flat(i, j)
        g, h = sums(index, shape[0] * shape[1])
        return _pair_tree(g.reshape(shape), h.reshape(shape))

    ranked = sorted(combinations(range(width), 2), key=lambda pair: -pair_step(*pair)[1])[:pair_count]
    for _ in range(pair_cycles):
        for i, j in ranked:
            step = rate * pair_step(i, j)[0]
            model.pairs[i, j] = model.pairs.get((i, j), 0.0) + step
            total += step[bins[:, i], bins[:, j]]
    return model


def fit_from(vectors: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fits on at most ``max_rows`` rows of (doc_id, features, label), chosen by a hash of the id, so copies get their share only."""
    rows = (vectors.where(F.col(label).isNotNull()).select("doc_id", "features", F.col(label).cast("double").alias("label"))
            .orderBy(F.xxhash64("doc_id"), F.xxhash64("features"), "label").limit(max_rows).select("features", "label").toPandas())
    matrix = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(matrix.astype(np.float32), rows["label"].to_numpy(float))


def score(model: AdditiveModel, vectors: str = "features") -> Column:
    """The probability that a feature vector belongs to a good document."""
    def scored(arrays: pa.Array) -> pa.Array:
        return pa.array(model.probability(np.asarray(arrays.flatten(), np.float32).reshape(-1, len(FEATURES))))
    return F.arrow_udf(scored, "double")(F.col(vectors))
