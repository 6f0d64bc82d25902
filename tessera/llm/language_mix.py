"""Language identification that treats a document as a mixture of languages.

Training counts hashed byte trigrams per language over all labelled texts. For a document, expectation
maximisation finds the language proportions that best explain its trigrams. Languages enter the
document's set one by one, strongest first, as long as each raises the likelihood by more than a
penalty that grows with the logarithm of the text's length.

A NULL text or one without a letter gets the language ``und`` and score 0. Without training texts every
document is ``und``. Rows are judged one by one, so repeated rows and extra columns do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import TextBlock, text_blocks

BINS = 1 << 14
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(9, 14), *range(33, 65), *range(91, 97), *range(123, 127)]] = 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _trigram_bins(block: TextBlock) -> np.ndarray:
    """The bin of the trigram that starts at each byte; digits, punctuation and white space are alike."""
    b = np.concatenate([_FOLD[block.data], np.array([32, 32], np.uint32)])
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (code * np.uint32(2654435769)) >> np.uint32(32 - 14)


def _own_bins(bins: np.ndarray, start: int, end: int) -> np.ndarray:
    return bins[start : max(start, end - 2)]


def count_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Trigram counts per language over all rows with a text and a language."""
    def partial(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, row = batch.column(1).to_pylist(), 0
            for block in text_blocks(batch.column(0)):
                bins = _trigram_bins(block)
                for start, end in zip(block.bounds[:-1], block.bounds[1:]):
                    total = totals.setdefault(langs[row], np.zeros(BINS, np.int64))
                    total += np.bincount(_own_bins(bins, start, end), minlength=BINS)
                    row += 1
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(used), pa.string()), "bin": pa.array(used, pa.int32()),
                "count": pa.array(total[used], pa.int64())})

    rows = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
            .mapInArrow(partial, "lang string, bin int, count bigint")
            .groupBy("lang", "bin").agg(F.sum("count").alias("count")))
    by_lang = rows.groupBy("lang").agg(F.collect_list(F.struct("bin", "count")).alias("cells")).orderBy("lang")
    out = {}
    for row in by_lang.toLocalIterator():
        out[row.lang] = np.zeros(BINS)
        bins, counts = zip(*row.cells)
        out[row.lang][list(bins)] = counts
    return out


@dataclass
class LanguageModel:
    """Trigram probabilities, one column per language."""

    names: list[str]
    table: np.ndarray

    def proportions(self, bins: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[int, float]:
        """Index of the main language among those that the penalty admits, and its share of the text."""
        likelihood = self.table[bins]
        total = counts.sum()
        penalty = np.log(total + 1.0)

        def mixture(chosen: list[int]) -> tuple[np.ndarray, float]:
            part = likelihood[:, chosen]
            share = np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                share = share * (part.T @ (counts / (part @ share))) / total
            return share, float(counts @ np.log(part @ share))

        everything, _ = mixture(list(range(len(self.names))))
        order = list(np.argsort(-everything, kind="stable"))
        chosen, (share, fit) = order[:1], mixture(order[:1])
        for candidate in order[1:]:
            wider, better = mixture([*chosen, candidate])
            if better - fit <= penalty:
                break
            chosen, share, fit = [*chosen, candidate], wider, better
        best = int(np.argmax(share))
        return chosen[best], float(everything[chosen[best]])

    def identify(self, texts: pa.Array) -> pa.Array:
        languages, scores, row = [], [], 0
        for block in text_blocks(texts):
            bins = _trigram_bins(block)
            plain = block.count(_ASCII_LETTER[block.data]) > 0
            for i, (start, end) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                lettered = plain[i] or any(map(str.isalpha, bytes(block.data[start:end]).decode("utf-8", "ignore")))
                if not self.names or not lettered:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = _own_bins(bins, start, end) if end - start > 2 else bins[start:end]
                counts = np.bincount(own, minlength=BINS)
                used = np.flatnonzero(counts)
                best, share = self.proportions(used, counts[used].astype(float))
                languages.append(self.names[best])
                scores.append(min(1.0, share))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Smoothed trigram probabilities of every language in the labelled texts."""
    counts = count_trigrams(docs, text, lang)
    if not counts:
        return LanguageModel([], np.zeros((BINS, 0)))
    table = np.stack(list(counts.values()), axis=1) + 0.5
    return LanguageModel(list(counts), table / table.sum(0))


def identify(model: LanguageModel, text: str = "text") -> Column:
    """A struct of the predicted language and its share of the document."""
    return F.arrow_udf(model.identify, "struct<lang_pred: string, score: double>")(F.col(text))
