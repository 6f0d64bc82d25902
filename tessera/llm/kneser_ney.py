"""Interpolated modified Kneser-Ney language model over words, with two words of context.

The probability of a word after two others is its discounted triple count plus a share of its probability after the last one.
That depends on how many different words precede the pair, and has in turn a share of the word's continuation
probability, by how many different words it follows. Counts of one, two and more have discounts of their own, estimated
from the counts of counts.

Spark counts in two passes over the texts. The first counts words and numbers them. The second deals every word triple, counted within its
task, to a part by its *middle* word: there both the counts after (first, middle) and the number of words before
(middle, last) are found from one shuffle of the triples. The triples of a frequent word are spread over parts by their
first word, its pairs by their last, and the partial numbers add up, so no part grows with the frequency of a word. All counts are whole.

The counts lie as sorted hash arrays in the shared folder and workers memory-map them. The arrays grow with the corpus.

A text is its words (A-Z lower-cased) and one end token; NULL and empty texts are just the end, and repeated texts count
each time. All words never seen in training share one unknown type, so the probabilities after any words add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import sorted_arrays as arrays
from tessera.llm.text_blocks import TextBlock, chain, mix, text_blocks
from tessera.session import fresh_folder

END = np.uint64(0xE4D0E4D0E4D0E4D1)
#: Numbers of the place before a text and of every word that training never saw; known words have larger ones.
START, UNKNOWN = np.uint64(0), np.uint64(1)
#: Tokens that a task counts before it hands its counts on, or scores at once.
HELD_TOKENS = 1 << 20


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every token, the end tokens included."""
    starts, ends, owner = block.words()
    tokens = np.full(len(owner) + block.size, END, np.uint64)
    tokens[np.arange(len(owner)) + owner] = block.hashes(starts, ends, fold_case=True)
    return tokens, np.repeat(np.arange(block.size), np.bincount(owner, minlength=block.size) + 1)


def _runs(texts: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The tokens of about ``HELD_TOKENS`` at a time: their hashes, the text of each, and the number of texts.

    Each run looks into most files of the model, so it must hold many tokens."""
    held, n_tokens, n_texts = [], 0, 0
    for column in texts:
        for block in text_blocks(column):
            tokens, owner = _tokens(block)
            held.append((tokens, owner + n_texts))
            n_tokens, n_texts = n_tokens + len(tokens), n_texts + block.size
            if n_tokens >= HELD_TOKENS:
                yield *map(np.concatenate, zip(*held)), n_texts
                held, n_tokens, n_texts = [], 0, 0
    if held:
        yield *map(np.concatenate, zip(*held)), n_texts


def _before(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The value one token earlier in the same text; zero at its start."""
    out = np.zeros_like(values)
    out[1:] = np.where(owner[1:] == owner[:-1], values[:-1], 0)
    return out


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """The amounts taken off counts of 0, 1, 2 and more."""
    if not ones or not twos:
        return np.array([0.0, 0.5, 0.5, 0.5])
    base = ones / (ones + 2 * twos)
    two = 2 - 3 * base * threes / twos
    more = 3 - 4 * base * fours / threes if threes else two
    return np.array([0.0, 1 - 2 * base * twos / ones, np.clip(two, 0.0, 1.9), np.clip(more, 0.0, 2.9)])


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Number of counts, their sum, and how many are one to four."""
    return np.array([len(counts), counts.sum(), *((counts == n).sum() for n in (1, 2, 3, 4))], np.int64)


def _sums_of(counts: np.ndarray) -> list[np.ndarray]:
    """What the discounts of a context need: sum of its counts, and how many are one, two and more."""
    return [counts, counts == 1, counts == 2, counts > 2]


def _after(count: np.ndarray, context: np.ndarray, discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of tokens by their count after a context (its ``_sums_of``), given that of the order below."""
    total = np.maximum(context[0], 1)
    seen = np.maximum(count - discounts[np.minimum(count, 3)], 0)
    return np.where(context[0] > 0, (seen + discounts[1:] @ context[1:] * lower) / total, lower)


@dataclass
class KneserNey:
    """The folder of the mapped tables, the totals and the discounts of a trained model.

    The tables have ``2 ** bits`` parts, of which ``per_file`` share a file."""

    folder: str
    bits: int
    per_file: int
    spread_at: int
    n_tokens: int = 0
    n_types: int = 0
    n_pairs: int = 0
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    unseen_share: float = 1.0

    def writer(self, table: str) -> arrays.TableWriter:
        return arrays.TableWriter(f"{self.folder}/{table}", self.per_file)

    def parts(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int32)

    def slots(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and place of numbered words."""
        return self.parts(numbers), (numbers >> np.uint64(self.bits)).astype(np.int64)

    def number(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the training count of each distinct token."""
        numbers, counts = np.full(len(tokens), UNKNOWN), np.zeros(len(tokens), np.int64)
        parts = self.parts(tokens)
        for known, places, held in arrays.find(f"{self.folder}/words", parts, tokens, self.per_file):
            numbers[known] = (held["rank"][places].astype(np.uint64) << np.uint64(self.bits)) | parts[known].astype(np.uint64)
            counts[known] = arrays.widen(held, places)
        return numbers, counts

    def region(self, word: np.ndarray, spread: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The part for what a word has beside another one; ``spread`` more parts take a frequent word's neighbours."""
        return self.parts(chain(word, mix(other + np.uint64(1)) % (spread + 1).astype(np.uint64)))

    def _score_run(self, tokens: np.ndarray, owner: np.ndarray, n_texts: int) -> list[np.ndarray]:
        types, which = np.unique(tokens, return_inverse=True)
        numbers, counts = self.number(types)
        base = np.log10((counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1)))
        follows, *contexts = self._neighbours(numbers)
        single = (np.maximum(follows - self.word_discounts[np.minimum(follows, 3)], 0) / max(self.n_pairs, 1)
                  + self.unseen_share / (self.n_types + 1))

        word = numbers[which]
        middle, spread = _before(word, owner), _before(counts[which] // self.spread_at, owner)
        first = _before(middle, owner)
        leading = _before(np.arange(len(word)), owner)  # the token before, for its context
        at_start = np.concatenate([[True], owner[1:] != owner[:-1]])
        starts = np.array([column[0] for column in self._neighbours(np.array([START]))[1:]])
        after_one = np.where(at_start, starts[:, None], np.stack(contexts)[:, which[leading]])
        pairs = arrays.lookup(f"{self.folder}/pairs", self.region(middle, spread, word), chain(middle, word), self.per_file)
        chance = _after(pairs, after_one, self.pair_discounts, single[which])

        region, context = self.region(middle, spread, first), chain(first, middle)
        triples = arrays.lookup(f"{self.folder}/triples", region, chain(context, word), self.per_file)
        after_two = np.zeros((4, len(word)), np.int64)
        for known, places, held in arrays.find(f"{self.folder}/contexts", region, context, self.per_file):
            kinds = arrays.widen(held, places) + held["kinds_from"][region[known] % self.per_file] // 4
            after_two[:, known] = held["kinds"].reshape(-1, 4)[kinds].T
        chance = _after(triples, after_two, self.triple_discounts, chance)
        per_text = lambda weights: np.bincount(owner, weights, n_texts)
        return [np.bincount(owner, minlength=n_texts), per_text((counts > 0)[which]), per_text(base[which]),
                per_text(np.log10(chance))]

    def _neighbours(self, numbers: np.ndarray) -> list[np.ndarray]:
        """How many words each word follows, and what its own followers' discounts need."""
        out = [np.zeros(len(numbers), np.int64) for _ in range(5)]
        parts, slots = self.slots(numbers)
        for chosen, within, held in arrays.files(f"{self.folder}/neighbours", parts, self.per_file):
            places = slots[chosen] + held["0_from"][within]
            inside = places < held["0_from"][within + 1]
            for name, column in enumerate(out):
                column[chosen[inside]] = arrays.widen(held, places[inside], str(name))
        return out

    def score(self, texts: pa.Array) -> pa.Array:
        rows = [self._score_run(*run) for run in _runs([texts])]
        columns = [np.concatenate(column) for column in zip(*rows)] if rows else [np.zeros(0)] * 4
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)],
                                          names=["n_tokens", "n_known", "base_score", "score"])


def _counted(batches, counts_of) -> Iterator[pa.RecordBatch]:
    """Hands on what ``counts_of`` finds in each run of tokens: the part of each distinct row, and its columns."""
    for tokens, owner, _ in _runs(batch.column(0) for batch in batches):
        yield arrays.pieces(*counts_of(tokens, owner))


def _write_words(model: KneserNey, batches) -> Iterator[pa.RecordBatch]:
    """Writes each part of the word table; the more frequent a word, the smaller its number."""
    table = model.writer("words")
    for part, columns in arrays.together(batches, 2):
        words, counts = arrays.totals(columns, 1)
        counts = counts.astype(np.int64)
        rank = np.empty(len(words), np.uint32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(1, len(words) + 1)
        table.add(part, arrays.index(words) | arrays.slim(counts) | {"rank": rank, "summary": _counts_of_counts(counts)})
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32())})
    table.flush()


def _write_triples(model: KneserNey, batches) -> Iterator[pa.RecordBatch]:
    """Writes triples and their contexts; hands on how many different words precede each pair."""
    triples, contexts = model.writer("triples"), model.writer("contexts")
    for part, (middle, first, last, spread, counts) in arrays.together(batches, 5):
        order, firsts = arrays.distinct([np.unique(middle, return_inverse=True)[1], first, last])
        counts = np.add.reduceat(counts[order], firsts).astype(np.int64)
        middle, first, last, spread = (column[order[firsts]] for column in (middle, first, last, spread))
        context = chain(first, middle)
        hashes = chain(context, last)
        order = np.argsort(hashes)
        triples.add(part, arrays.index(hashes[order]) | arrays.slim(counts[order]) | {"summary": _counts_of_counts(counts)})

        firsts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        sums = np.stack([np.add.reduceat(column.astype(np.uint64), firsts) for column in _sums_of(counts)])
        hashes = context[firsts]
        order = np.argsort(hashes)
        code = chain(chain(sums[0], sums[1]), chain(sums[2], sums[3]))
        _, example, which, often = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        common = np.argsort(-often, kind="stable")
        rank = np.empty(len(common), np.int64)
        rank[common] = np.arange(len(common))
        contexts.add(part, arrays.index(hashes[order]) | arrays.slim(rank[which][order])
                     | {"kinds": sums[:, example[common]].T.astype(np.int64).ravel()})

        order, firsts = arrays.distinct([middle, last])
        preceding = np.diff(np.append(firsts, len(order)))
        middle, last, spread = (column[order[firsts]] for column in (middle, last, spread))
        yield arrays.pieces(model.region(middle, spread, last), [middle, last, preceding])
    triples.flush()
    contexts.flush()


def _write_pairs(model: KneserNey, batches) -> Iterator[pa.RecordBatch]:
    """Writes pairs with the number of words before them; hands on what each word follows and is followed by.

    The words of several parts are added up first: each part has words of nearly all others."""
    table, held, size = model.writer("pairs"), [], 0

    def flush() -> pa.RecordBatch:
        words = arrays.totals([np.concatenate(column) for column in zip(*held)], 1)
        return arrays.pieces(model.parts(words[0]), words)

    for part, columns in arrays.together(batches, 3):
        first, last, counts = arrays.totals(columns, 2)
        counts = counts.astype(np.int64)
        hashes = chain(first, last)
        order = np.argsort(hashes)
        table.add(part, arrays.index(hashes[order]) | arrays.slim(counts[order]) | {"summary": _counts_of_counts(counts)})
        none = np.zeros(len(counts), np.int64)
        held.append(arrays.totals([np.concatenate([first, last]), np.concatenate([none, none + 1]),
                                   *(np.concatenate([column.astype(np.int64), none]) for column in _sums_of(counts))], 1))
        size += len(held[-1][0])
        if size >= HELD_TOKENS:
            yield flush()
            held, size = [], 0
    table.flush()
    if held:
        yield flush()


def _write_neighbours(model: KneserNey, batches) -> Iterator[pa.RecordBatch]:
    """Writes, by the number of a word, how many words it follows and what the discounts after it need."""
    table = model.writer("neighbours")
    for part, columns in arrays.together(batches, 6):
        numbers, *sums = arrays.totals(columns, 1)
        slots = model.slots(numbers)[1]
        dense = np.zeros((5, slots.max() + 1), np.int64)
        dense[:, slots] = np.stack(sums).astype(np.int64)
        stored = {"summary": _counts_of_counts(dense[0][dense[0] > 0])}
        for name, column in enumerate(dense):
            stored |= arrays.slim(column, str(name))
        table.add(part, stored)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32())})
    table.flush()


def _summary(spark: SparkSession, model: KneserNey, table: str) -> np.ndarray:
    """The counts of counts of a table, added up over its files."""
    def read(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(6, np.int64)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                held = arrays.load(f"{model.folder}/{table}/{file}")
                total += 0 if held is None else held["summary"].reshape(-1, 6).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(6), pa.int32()), pa.array(total)], names=["at", "n"])

    n_files = (1 << model.bits) // model.per_file
    files = spark.range(0, n_files, 1, min(n_files, 64)).select(F.col("id").cast("int"))
    rows = files.mapInArrow(read, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()
    return np.array([row.n for row in rows])


def train(docs: DataFrame, text: str = "text", spread_at: int = 1 << 19) -> KneserNey:
    """Counts the texts and derives discounts, context weights and continuation counts.

    The neighbours of a word lie in one part more for every ``spread_at`` times that it occurs.
    """
    docs = docs.select(F.col(text).alias("text"))
    spark = docs.sparkSession
    bits = arrays.text_bits(docs)
    model = KneserNey(fresh_folder(spark, "language-model"), bits, max((1 << bits) // arrays.MAX_FILES, 1), spread_at)

    def words(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        types, counts = np.unique(tokens, return_counts=True)
        return model.parts(types), [types, counts]

    def triples(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        types, which = np.unique(tokens, return_inverse=True)
        numbers, counts = model.number(types)
        ascending = np.argsort(numbers)
        place = np.empty(len(types), np.int64)  # from 1, as 0 is the place before a text; short, so that triples sort fast
        place[ascending] = np.arange(1, len(types) + 1)
        numbers, spreads = np.append(START, numbers[ascending]), np.append(0, counts[ascending] // spread_at)
        last = place[which]
        middle = _before(last, owner)
        first = _before(middle, owner)
        order, firsts = arrays.distinct([middle, first, last])
        middle, first, last = (column[order[firsts]] for column in (middle, first, last))
        spread = spreads[middle]
        middle, first, last = numbers[middle], numbers[first], numbers[last]
        return model.region(middle, spread, first), [middle, first, last, spread, np.diff(np.append(firsts, len(order)))]

    dealt = arrays.by_part(docs.mapInArrow(lambda batches: _counted(batches, words), arrays.PIECES), model.per_file)
    dealt.mapInArrow(lambda batches: _write_words(model, batches), "part int").agg(F.count("*")).collect()
    dealt = arrays.by_part(docs.mapInArrow(lambda batches: _counted(batches, triples), arrays.PIECES), model.per_file)
    dealt = arrays.by_part(dealt.mapInArrow(lambda batches: _write_triples(model, batches), arrays.PIECES), model.per_file)
    dealt = arrays.by_part(dealt.mapInArrow(lambda batches: _write_pairs(model, batches), arrays.PIECES), model.per_file)
    dealt.mapInArrow(lambda batches: _write_neighbours(model, batches), "part int").agg(F.count("*")).collect()

    words_seen, pairs, follows = (_summary(spark, model, table) for table in ("words", "pairs", "neighbours"))
    model.n_types, model.n_tokens, model.n_pairs = int(words_seen[0]), int(words_seen[1]), int(pairs[0])
    model.triple_discounts = _discounts(*_summary(spark, model, "triples")[2:])
    model.pair_discounts, model.word_discounts = _discounts(*pairs[2:]), _discounts(*follows[2:])
    if model.n_pairs:
        known = [follows[2], follows[3], follows[0] - follows[2] - follows[3]]
        model.unseen_share = float(model.word_discounts[1:] @ known) / model.n_pairs
    return model


def score(model: KneserNey, text: str = "text") -> Column:
    """A struct of n_tokens, n_known, base_score (add-half unigrams) and score (log10 probability)."""
    return F.arrow_udf(model.score, "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")(F.col(text))


def perplexity(score_column: str = "score", tokens: str = "n_tokens") -> Column:
    return F.pow(F.lit(10.0), -F.col(score_column) / F.col(tokens))
