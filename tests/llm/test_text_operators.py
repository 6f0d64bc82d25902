"""Operators that judge each text on its own or learn from labelled texts."""

import collections
import functools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import kneser_ney, language_mix, quality_gam, rule_ledger, sorted_arrays, toxic_segments
from tessera.llm.text_blocks import text_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, measures int, failed string"
ODD_TEXTS = [None, "", " \n\t ", "one", "a\n\na\na b", "É é\x0bx\x0cy\r\nz", "word " * 3000, "x" * 70_000, "same same", "same same"]


def _docs(spark, texts, lang=None):
    rows = [(i if i != 3 else None, text, lang, "s", 1, "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _sentences(seed, words, count, length):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=length)) for _ in range(count)]


def test_words_and_hashes_match_plain_splitting():
    texts = [text or "" for text in ODD_TEXTS]
    seen = {}
    found = []
    for block in text_blocks(pa.array(texts), block_bytes=50):
        starts, ends, owner = block.words()
        hashes = block.hashes(starts, ends, fold_case=True)
        words = [bytes(block.data[a:b]).lower() for a, b in zip(starts, ends)]
        for word, code in zip(words, hashes):
            assert seen.setdefault(word, code) == code
        found += [[w for w, o in zip(words, owner) if o == i] for i in range(block.size)]
    assert found == [text.encode().lower().split() for text in texts]
    assert len(set(seen.values())) == len(seen)


def test_rule_ledger_counts_like_a_plain_loop(spark):
    rows = rule_ledger.judge(_docs(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row, text in zip(rows, ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(triples)
        covered = {i + step for i, triple in enumerate(triples) if counts[triple] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.base_failed and row.kept)


def test_policies_and_ablation_read_only_the_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed bigint")
    policy = rule_ledger.Policy("two", ("too_few_words", "repeated_passages"))
    assert ledger.where(rule_ledger.rejected(policy)).count() == 3
    rows = {r.rule: (r.n_failed, r.n_failed_alone) for r in rule_ledger.ablation(ledger, policy).collect()}
    assert rows == {"too_few_words": (3, 2), "repeated_passages": (1, 0)}


def test_quality_model_separates_held_out_texts():
    draw = np.random.RandomState(0)
    rows = draw.rand(4000, len(quality_gam.FEATURES)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)  # only the pair of features tells
    model = quality_gam.fit(rows[:3000], labels[:3000], cycles=20)
    right = (model.probability(rows[3000:]) >= 0.5) == (labels[3000:] == 1)
    assert right.mean() > 0.9


def test_quality_sample_is_not_filled_by_copies(spark, monkeypatch):
    values = [0.1] * 200 + [0.2] * 200 + [1.0 + i for i in range(100)]
    vectors = spark.createDataFrame([(i, [v], 1) for i, v in enumerate(values)], "doc_id bigint, features array<float>, label int")
    monkeypatch.setattr(quality_gam, "fit", lambda rows, labels: rows[:, 0])
    sample = quality_gam.fit_from(vectors, "label", max_rows=200)
    assert len(sample) == 200 and min((sample == np.float32(v)).sum() for v in (0.1, 0.2)) > 40


def test_quality_features_of_odd_texts_and_no_labels(spark):
    vectors = _docs(spark, ODD_TEXTS).select("doc_id", quality_gam.features("text").alias("features"))
    model = quality_gam.fit_from(vectors.withColumn("label", F.lit(None).cast("int")), "label")
    scores = [r.score for r in vectors.select(quality_gam.score(model).alias("score")).collect()]
    assert scores == [0.5] * len(ODD_TEXTS)


def test_languages_of_held_out_texts(spark):
    a, b = ["the", "thing", "house", "with"], ["que", "casa", "niño", "mañana"]
    texts = _sentences(1, a, 20, 12) + _sentences(2, b, 20, 12)
    train = spark.createDataFrame([(t, "aa" if i < 20 else "bb") for i, t in enumerate(texts)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    model = language_mix.train(train)
    tests = _sentences(3, a, 5, 8) + _sentences(4, b, 5, 8) + [None, "", "12 34 !", "É", "a"]
    found = [r.f for r in _docs(spark, tests).select(language_mix.identify(model).alias("f")).collect()]
    assert [f.lang_pred for f in found[:10]] == ["aa"] * 5 + ["bb"] * 5
    assert [f.lang_pred for f in found[10:13]] == ["und"] * 3
    assert all(f.lang_pred in model.names for f in found[13:]) and all(0 <= f.score <= 1 for f in found)
    empty = language_mix.train(train.limit(0))
    assert _docs(spark, ["text"]).select(language_mix.identify(empty).alias("f")).first().f.lang_pred == "und"


def _every_segment(gains):
    """All maximal segments by definition: the best span, then the same on either side of it."""
    spans = [(sum(gains[i:j]), -j + i, i, j) for i in range(len(gains)) for j in range(i + 1, len(gains) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    total, _, i, j = max(spans, key=lambda s: (round(s[0], 9), s[1]))
    return _every_segment(gains[:i]) + [round(total, 6)] + _every_segment(gains[j:])


def test_segments_match_the_definition():
    draw = random.Random(5)
    for _ in range(200):
        length = draw.randint(1, 14)
        hits = sorted(draw.sample(range(length), draw.randint(1, length)))
        gains = [draw.choice([0.31, 0.77, 1.23]) for _ in hits]
        line = [-0.5] * length
        for at, gain in zip(hits, gains):
            line[at] = gain
        found = toxic_segments.segments(np.array(hits), np.array(gains), 0.5)
        assert [round(score, 6) for _, _, score in found] == _every_segment(line)


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    plain, rude = [f"w{i}" for i in range(60)], ["rudeword", "badword"]  # made-up words for the test
    clean = _sentences(1, plain, 300, 40)
    toxic = [f"{text} Rudeword, badword! {text}" for text in _sentences(2, plain, 60, 20)]
    rows = [(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(None, 0), ("", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id bigint, toxic int")
    model = toxic_segments.fit(docs, labels)
    tests = [" ".join(plain * 3), None, "", " ".join(plain[:30] + rude + plain[30:])]
    scores = [r.s for r in _docs(spark, tests).select(toxic_segments.score(model).alias("s")).collect()]
    assert max(scores[:3]) < 0.3 <= scores[3]
    untaught = toxic_segments.fit(docs, labels.where("toxic = 0"))
    assert _docs(spark, tests).select(F.max(toxic_segments.score(untaught)).alias("s")).first().s < 0.01


def test_language_model_beats_word_frequencies(spark):
    draw = random.Random(3)
    follows = {w: draw.sample("abcdefghij", 3) for w in "abcdefghij"}
    def text():
        words = [draw.choice("abcdefghij")]
        while len(words) < 30:
            words.append(draw.choice(follows[words[-1]]))
        return " ".join(words)
    model = kneser_ney.train(_docs(spark, [text() for _ in range(60)] + [None, ""]))
    held_out = _docs(spark, [text() for _ in range(20)] + [None, "unknown"])
    rows = [r.s for r in held_out.select(kneser_ney.score(model).alias("s")).collect()]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert (rows[-2].n_tokens, rows[-1].n_tokens, rows[-1].n_known) == (1, 2, 1)
    nothing = kneser_ney.train(_docs(spark, []))
    assert nothing.n_tokens == 0
    assert np.isfinite(_docs(spark, ["x"]).select(kneser_ney.score(nothing).alias("s")).first().s.score)


def test_language_model_uses_two_words_of_context(spark):
    draw = random.Random(4)
    def text():  # a word depends on the two before it, and on neither alone
        words = [draw.randrange(8), draw.randrange(8)]
        while len(words) < 40:
            words.append((words[-1] + words[-2]) % 8 if draw.random() < 0.9 else draw.randrange(8))
        return " ".join(f"w{w}" for w in words)
    train, held_out = _docs(spark, [text() for _ in range(100)]), _docs(spark, [text() for _ in range(20)])
    row = held_out.select(kneser_ney.score(kneser_ney.train(train)).alias("s")).agg(F.avg(F.col("s.score") / F.col("s.n_tokens"))).first()
    assert row[0] > 0.6 * np.log10(1 / 8)  # what a model of single words or pairs reaches at best


def _plain_kneser_ney(train, texts):
    """Log10 probability of each text, and of its single words, from dictionaries of counts."""
    tokens = lambda text: (text or "").lower().split() + ["<end>"]
    windows = lambda text: list(zip(["<start>", "<start>"] + tokens(text), ["<start>"] + tokens(text), tokens(text)))
    counts = [None, None, collections.Counter(w for text in train for w in windows(text))]
    counts[1] = collections.Counter(key[1:] for key in counts[2])
    counts[0] = collections.Counter(key[1:] for key in counts[1])
    discounts, sums = [], []
    for table in counts:
        n = collections.Counter(table.values())
        y = n[1] / (n[1] + 2 * n[2])
        two = 2 - 3 * y * n[3] / n[2]
        more = 3 - 4 * y * n[4] / n[3] if n[3] else two
        discounts.append([0, 1 - 2 * y * n[2] / n[1], min(max(two, 0), 1.9), min(max(more, 0), 2.9)])
        total, kept = collections.Counter(), collections.Counter()
        for key, count in table.items():
            total[key[:-1]] += count
            kept[key[:-1]] += discounts[-1][min(count, 3)]
        sums.append((total, kept))
    words = collections.Counter(word for text in train for word in tokens(text))

    def chance(key):
        lower = chance(key[1:]) if len(key) > 1 else 1 / (len(words) + 1)
        total, kept = (part[key[:-1]] for part in sums[len(key) - 1])
        count = counts[len(key) - 1][key]
        return (max(count - discounts[len(key) - 1][min(count, 3)], 0) + kept * lower) / total if total else lower

    base = lambda word: np.log10((words[word] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1)))
    return [(sum(np.log10(chance(w)) for w in windows(text)), sum(map(base, tokens(text)))) for text in texts]


def test_language_model_equals_plain_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(sorted_arrays, "PART_BYTES", 400)  # many parts
    draw = random.Random(12)
    text = lambda: " ".join(f"{'Ww'[draw.randrange(2)]}{int(draw.paretovariate(0.7)) % 90}" for _ in range(draw.randrange(60)))
    train = [text() for _ in range(150)] + [None, "", "same words again"] + ["same words again"] * 400
    texts = train[:20] + [text() for _ in range(20)] + [None, "never seen", "same words again"]
    model = kneser_ney.train(_docs(spark, train), spread_at=30)  # and frequent words lie in several of them
    assert model.bits > 4
    rows = [r.s for r in _docs(spark, texts).select(kneser_ney.score(model).alias("s")).collect()]
    np.testing.assert_allclose([(r.score, r.base_score) for r in rows], _plain_kneser_ney(train, texts), rtol=1e-9)


def test_language_model_parts_share_files(spark, monkeypatch):
    monkeypatch.setattr(sorted_arrays, "PART_BYTES", 100)
    monkeypatch.setattr(sorted_arrays, "MAX_FILES", 4)
    draw = random.Random(13)
    train = [" ".join(f"w{int(draw.paretovariate(0.7)) % 90}" for _ in range(40)) for _ in range(120)]
    texts = train[:10] + [" ".join(reversed(text.split())) for text in train[:10]] + [None, "never seen"]
    model = kneser_ney.train(_docs(spark, train), spread_at=30)
    assert model.bits > 6
    for table in ("words", "triples", "contexts", "pairs", "neighbours"):
        assert 1 <= len(os.listdir(f"{model.folder.removeprefix('file:')}/{table}")) <= 4
    rows = [r.s for r in _docs(spark, texts).select(kneser_ney.score(model).alias("s")).collect()]
    np.testing.assert_allclose([(r.score, r.base_score) for r in rows], _plain_kneser_ney(train, texts), rtol=1e-9)


def test_many_parts_keep_few_files_open(tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_arrays, "load", functools.lru_cache(maxsize=50)(sorted_arrays.load.__wrapped__))
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 200, np.uint64))
    for part in range(600):
        sorted_arrays.save(f"{tmp_path}/{part}", sorted_arrays.index(hashes) | sorted_arrays.slim(np.arange(200) + part + 1))
    parts = np.repeat(np.arange(700), 2)  # the last hundred don't exist
    found = sorted_arrays.lookup(str(tmp_path), parts, np.tile(np.array([hashes[7], hashes[7] ^ np.uint64(1 << 40)]), 700))
    assert found.tolist() == [count for part in range(700) for count in (part + 8 if part < 600 else 0, 0)]
    assert sum(str(tmp_path) in os.readlink(f"/proc/self/fd/{f}") for f in os.listdir("/proc/self/fd") if os.path.exists(f"/proc/self/fd/{f}")) == 0
    assert open("/proc/self/maps").read().count(str(tmp_path)) <= 50


@pytest.mark.parametrize("column", [lambda: quality_gam.features("text"), lambda: toxic_segments.score(
    toxic_segments.SegmentModel(np.zeros(0, np.uint64), np.zeros(0)))])
def test_empty_tables_give_empty_results(spark, column):
    assert _docs(spark, []).select(column()).count() == 0
