"""Operators that compare documents with each other, mix them or write them."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import curriculum, huffman_ids, line_runs, lsh_forest, string_tiling
from tessera.llm.queries import tokenizer_file
from tessera.llm.tokenizer import PieceEncoder

SCHEMA = "doc_id bigint, text string, source string, n int, start int, bucket string"


def _docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None if i is None or i % 5 == 0 else f"s{i % 3}", 1, 2, "b") for i, t in zip(ids, texts)], SCHEMA)


def _text(draw, length):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(length))


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _exact_groups(texts, width):
    sets = [_shingles(text, width) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(1), [None, "", "one", "ONE", "two words", "x " * 3000]
    for _ in range(12):
        base = _text(draw, 80).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    origin = _text(draw, 60).split()  # many copies of one origin, each changed elsewhere: a crowded region
    texts += [" ".join(origin[:i] + ["other"] + origin[i + 1 :]) for i in range(50)] + [" ".join(origin)]
    group, sizes = _exact_groups(texts, 5)
    rows = {r.doc_id: r for r in lsh_forest.near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows.values())


def test_near_duplicates_among_many_documents_of_one_template(spark):
    draw = random.Random(8)
    template = _text(draw, 104)
    texts = [f"{template} {_text(draw, 21)}" for _ in range(1200)]  # any two resemble each other by 0.7
    for i in range(0, 40, 2):  # and these pairs by 0.82
        texts[i + 1] = f"{texts[i].rsplit(' ', 12)[0]} {_text(draw, 12)}"
    rows = lsh_forest.near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 40 else i for i in range(1200)}


def test_near_duplicates_of_odd_rows(spark):
    rows = lsh_forest.near_duplicates(_docs(spark, ["a b c d e f"] * 4, [None, 7, 7, 3])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (7, 3, False), (7, 3, False)]
    assert lsh_forest.near_duplicates(_docs(spark, [])).count() == 0


def test_shared_lines_match_a_plain_loop(spark):
    draw = random.Random(2)
    pool = [f"  A shared Line number {i} of the pool " for i in range(12)] + ["short", "", "É" * 20, "É" * 19]
    texts = ["\n".join(draw.choices(pool, k=draw.randrange(1, 9))) for _ in range(40)] + [None, ""]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower() if line.isascii() else line
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r.doc_id: r for r in line_runs.drop_shared_lines(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_runs_keep_counts_over_batches(spark):
    runs = line_runs.LineRuns(spark)
    batch = lambda *rows: spark.createDataFrame([(i, k.encode()) for i, k in rows], "doc_id bigint, key binary")
    for i in range(7):
        runs.add(batch((i, "common"), (i, f"own{i}")))
    assert [(r.key, r.last_doc) for r in runs.shared(3).collect()] == [(bytearray(b"common"), 6)]
    assert max(map(len, runs.levels)) < line_runs.FAN_OUT
    assert [r.doc_id for r in runs.unseen(batch((8, "common"), (9, "fresh"))).collect()] == [9]


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    sized = _docs(spark, [" ".join("x" * draw.randrange(400)) for _ in range(300)] + [None]).withColumn("size", curriculum.n_words())
    rows = curriculum.mix(sized).collect()
    assert len(rows) == 301 and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, sizes, targets = collections.Counter(), collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
        assert all(0 <= p < 1 for p in r.positions) and sorted(r.positions) == r.positions
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 2 * sizes[s] for s in targets)
    again = {r.doc_id: r.taken for r in curriculum.mix(sized.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    assert curriculum.mix(sized.limit(0)).count() == 0
    clashing = sized.withColumns({name: F.lit("kept") for name in ("bucket", "start", "offset", "row", "id", "drift", "draw", "running")})
    row = curriculum.mix(clashing.withColumn("target", F.lit("replaced"))).first()
    assert {row[name] for name in ("bucket", "start", "offset", "row", "id", "drift", "draw", "running")} == {"kept"} and row.target > 0


def _plain_targets(sizes, weights=(5, 2, 1)):
    """Shares of 150% of all words by weight; what exceeds twice a source's size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [n for n in names if n not in targets]
        shares = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if shares[n] > 2 * sizes[n]]
        if not over:
            return targets | shares
        targets |= {n: 2 * sizes[n] for n in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_plain_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {name: draw.choice([1, 40, 300, 5000]) for name in [None, "a", "b", "Z", "é", "c", "d"][: 3 + seed]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    assert {r.source: r.target for r in curriculum.source_targets(rows).collect()} == pytest.approx(_plain_targets(sizes))


def test_files_are_ordered_by_number(spark):
    names = [f"part-{n}-0b2c-c{part}.snappy.parquet" for n, part in [("00007", "000"), ("99999", "000"), ("99999", "1000"), ("100000", "001")]]
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    assert [r.name for r in rows.repartition(3).orderBy(*corpus_pipeline.file_place("name")).collect()] == names


def test_reordered_benchmark_passages_are_caught(spark):
    draw = random.Random(6)
    parts = [_text(draw, 12) for _ in range(4)]
    items = spark.createDataFrame([(7, ". ".join(parts)), (8, None), (9, ""), (None, _text(draw, 30)), (10, "three word item")],
                                  "item_id bigint, text string")
    filler = _text(draw, 300)
    texts = [filler, f"{filler} {parts[2].upper()}! {filler} {parts[0]}, {parts[3]} {parts[1]}", f"{filler} {parts[0]}", None, "",
             "a Three word, item b"]
    found = [(r.doc_id, r.item_id, r.coverage) for r in string_tiling.contaminated(_docs(spark, texts), items).collect()]
    assert sorted(found) == [(1, 7, 1.0), (5, 10, 1.0)]
    assert string_tiling.contaminated(_docs(spark, texts), items.limit(0)).count() == 0
    assert string_tiling.contaminated(_docs(spark, []), items).count() == 0
    docs = _docs(spark, [*texts, texts[1]], [None, 1, 2, 3, 4, 5, 1])
    kept = string_tiling.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "None"]
    assert sorted(r.doc_id for r in string_tiling.contaminated(docs, items.unionAll(items)).collect()) == [1] * 4 + [5] * 2


def test_leaks_equal_tiling_of_every_pair(spark):
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(12)}" if draw.random() < 0.3 else f"w{draw.randrange(400)}"
    items = [[word() for _ in range(draw.randrange(1, 40))] for _ in range(25)]
    docs = []
    for _ in range(60):
        text = [word() for _ in range(draw.randrange(80))]
        for item in draw.sample(items, 2):
            cut, end = sorted((draw.randrange(len(item) + 1), draw.randrange(len(item) + 1)))
            at = draw.randrange(len(text) + 1)
            text[at:at] = item[cut:end]
        docs.append(text)
    code = {f"w{i}": i for i in range(400)}
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            found = string_tiling.tiles(*(np.array([code[w] for w in side], np.uint64) for side in (item, doc)), min(5, len(item)))
            if 2 * sum(t[2] for t in found) >= len(item):
                expected[d, i] = len(found)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    rows = string_tiling.contaminated(_docs(spark, [" ".join(doc) for doc in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.n_tiles for r in rows} == expected and len(expected) > 10


@given(st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=40))
@settings(max_examples=60, deadline=None)
def test_tiles_are_common_and_disjoint(item, doc):
    a, b = np.array(item, np.uint64), np.array(doc, np.uint64)
    found = string_tiling.tiles(a, b, 2)
    assert all(item[i : i + n] == doc[j : j + n] for i, j, n in found)
    for side in (0, 1):
        covered = [t[side] + step for t in found for step in range(t[2])]
        assert len(covered) == len(set(covered))
    common = [n for n in range(2, len(item) + 1) if {tuple(item[i : i + n]) for i in range(len(item) - n + 1)}
              & {tuple(doc[j : j + n]) for j in range(len(doc) - n + 1)}]
    assert (found[0][2] if found else None) == (max(common) if common else None)


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=300))
@settings(max_examples=60, deadline=None)
def test_codes_are_complete_and_short(counts):
    lengths = huffman_ids.code_lengths(np.array(counts), 9)
    used = lengths[np.array(counts) > 0]
    assert (lengths[np.array(counts) == 0] == 0).all()
    assert len(used) <= 1 or (used.max() <= 9 and (2.0 ** -used).sum() == 1)


@given(st.lists(st.integers(0, 40), max_size=1500))
@settings(max_examples=60, deadline=None)
def test_packed_ids_come_back(ids):
    ids = np.array([*ids, 3], np.int64)
    lengths = huffman_ids.code_lengths(np.bincount(ids))
    bits, checkpoints = huffman_ids.pack(ids, lengths, huffman_ids.canonical_codes(lengths))
    assert huffman_ids.Decoder(lengths).unpack(bits, checkpoints, len(ids)).tolist() == ids.tolist()


def test_token_files_hold_the_tokenizer_output(spark, tmp_path):
    texts = ["Hello, world's 12 things!\nNext line", None, "", "a  b\n\n c", " lead", "trail ", "é\xa0ñ\tx", "word " * 5000, "same", "same"]
    docs = _docs(spark, texts, [5, 9, 1, 0, 3, 2, 8, 7, 6, 6])
    huffman_ids.write_ids(docs, str(tmp_path / "ids"), tokenizer_file())
    rows = huffman_ids.digests(huffman_ids.read_ids(spark, str(tmp_path / "ids"))).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    by_id = sorted(zip([5, 9, 1, 0, 3, 2, 8, 7, 6, 6], texts), key=lambda pair: pair[0])
    for row, (doc_id, text) in zip(rows, by_id, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@given(st.text(alphabet="ab' \n\t\x0b\x1c\xa0,.!1é", max_size=30))
@settings(max_examples=300, deadline=None)
def test_pieces_encode_like_whole_texts(text):
    encoder = _ENCODER.setdefault(0, PieceEncoder(tokenizer_file()))
    assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


_ENCODER: dict[int, PieceEncoder] = {}


def test_pipeline_writes_tokens_in_training_order(spark, tmp_path):
    draw = random.Random(9)
    docs = _docs(spark, [_text(draw, draw.randrange(1, 60)) for _ in range(200)])
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    rows = corpus_pipeline.write_token_files(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("start").collect()
    positions = {r.doc_id: iter(r.positions) for r in curriculum.mix(docs.withColumn("size", curriculum.n_words())).collect()}
    order = [next(positions[r.doc_id]) for r in rows]
    assert order == sorted(order) and len(rows) > len({r.doc_id for r in rows}) > 100


def test_pipeline_keeps_columns_and_clean_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("bucket", F.lit("kept"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data)
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.toPandas(), out.schema)
        assert docs.count() > 0
