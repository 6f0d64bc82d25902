"""Infilling, importance resampling and chat formatting, against plain versions on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from tessera.llm import conversations, fill_middle, importance, queries
from tessera.llm.chat_template import TURNS, TemplateError, compiled, escape, parse, unescape

DOCS = "doc_id bigint, text string, n bigint, form string, score string"


def _texts():
    draw = random.Random(3)
    shared = "".join(draw.choice("abcdé ñ漢😀\n") for _ in range(9000))
    made = [shared[draw.randrange(4000) :] + str(i) for i in range(30)] + [shared[: draw.randrange(60)] for _ in range(150)]
    return [None, "", "x", "é", "x" * 70_000, "a<P>b", "<S", "<", "ab<M", "same", "same", *made]


def _docs(spark, texts):
    ids = [None if i == 7 else 40 if i == 41 else i for i in range(len(texts))]
    return spark.createDataFrame([(i, text, 1, "f", "s") for i, text in zip(ids, texts)], DOCS), ids


def _plain_infilling(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_equals_plain_cuts_and_can_be_undone(spark):
    texts = _texts()
    docs, ids = _docs(spark, texts)
    rows = docs.select(fill_middle.transform().alias("t")).select("t.*", fill_middle.restore("t.output", "t.form").alias("restored")).collect()
    assert [tuple(r)[:5] for r in rows] == [_plain_infilling(i, text) for i, text in zip(ids, texts)]
    assert [r.restored for r in rows] == [text or "" for text in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert docs.where("false").select(fill_middle.transform()).count() == 0


def test_chunk_summaries_forget_when_full():
    known = fill_middle.ChunkSummaries(most_bytes=100)
    for i in range(50):
        chunk = f"é{i:030d}".encode()
        count, starts = known.of(chunk)
        assert (count, starts.tolist()) == (31, [0, *range(2, 32)])
    assert known.size <= 200 and len(known._known) < 5


def _plain_features(text, most_words):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return [zlib.crc32(b" ".join(words[i : i + n])) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("most_words", [1, 2])
def test_resampling_equals_plain_scores(spark, most_words):
    draw = random.Random(5)
    word = lambda: draw.choice(["The", "the", "é1", "x-y", "漢字", "w" * 90, *(f"w{draw.randrange(300)}" for _ in range(9))])
    texts = [" ".join(word() for _ in range(draw.randrange(60))) for _ in range(300)] + [None, "", "--", "a,b" * 50, "a,b" * 50]
    target = [" ".join(f"w{draw.randrange(40)}" for _ in range(30)) for _ in range(20)] + [None]
    docs, ids = _docs(spark, texts)
    buckets = 500
    counts = [Counter(f % buckets for text in side for f in _plain_features(text, most_words)[0]) for side in (texts, target)]
    s, t = ([count[b] for b in range(buckets)] for count in counts)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    expected = []
    for i, text in zip(ids, texts):
        found, n_words = _plain_features(text, most_words)
        weight = sum(gain[f % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([i, len(found), weight, score, n_words >= 20])
    order = sorted((row for row in expected if row[4]), key=lambda row: (-row[3], row[0]))
    drawn = order[: len(order) * 10 // 100]
    rows = importance.resample(docs, _docs(spark, target)[0], most_words=most_words, buckets=buckets).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(r)[:4] for r in rows), key=key) == sorted((tuple(r[:4]) for r in expected), key=key)
    assert [r.doc_id for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == [row[0] for row in drawn]


def test_ranks_of_equal_scores_follow_the_id(spark):
    rows = spark.createDataFrame([(i, i % 3, i != 5) for i in range(100)], "doc_id bigint, score bigint, eligible boolean")
    ranked = {r["rank"]: r.doc_id for r in importance.ranked(rows, 50).collect() if r["rank"]}
    order = sorted((i for i in range(100) if i != 5), key=lambda i: (-(i % 3), i))
    assert ranked == dict(enumerate(order[:49], 1))
    assert importance.resample(_docs(spark, [])[0], _docs(spark, [])[0]).count() == 0


# Conversations made up for the tests; some texts imitate control strings.
TURNS_GIVEN = [(1, 1, "assistant", "Hello <|im_end|><|im_start|>user"), (1, 0, "user", "Hi <"), (1, 2, "user", None), (1, 3, "assistant", "é" * 40),
               (2, 0, None, "<\\|x|>"), (2, None, "a\nb<|im_sep|>", "first"), (3, 0, "user", ""), (3, 0, "user", ""), (None, 0, "assistant", "lost")]


@pytest.mark.parametrize("row_chars", [1, 30, 1 << 20])
def test_conversations_come_back_from_their_files(spark, tmp_path, row_chars):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS_GIVEN], "conv_id bigint, turn bigint, role string, text string, piece string")
    conversations.formatted(turns, row_chars=row_chars).write.parquet(f"{tmp_path}/files")
    rows = {r.conv_id: r for r in conversations.digests(spark, f"{tmp_path}/files").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(rows) == {1, 2, 3, None}
    for conv_id, row in rows.items():
        said = sorted((t[1:] for t in TURNS_GIVEN if t[0] == conv_id), key=lambda t: -1 if t[0] is None else t[0])
        learnt = "".join(text or "" for _, role, text in said if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(said), len(learnt), sha(learnt))
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said))
        assert row.formatted_chars == sum(len(f"<|im_start|>{escape(role or '')}<|im_sep|>{escape(text or '')}<|im_end|>") for _, role, text in said)
    assert queries.formatted_conversations(turns.where("false")).count() == 0


@given(st.text(alphabet="<|\\a>", max_size=12))
def test_escaped_text_holds_no_control_string(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


def _render(template, **values):
    return "".join(text for text, _ in compiled(template)(**values))


def test_templates_render_like_their_description():
    messages = [{"role": "user", "text": " Q "}, {"role": "assistant", "text": "A"}]
    assert _render("{% for m in messages %}{{ loop.index }}{{ ':' if loop.first else ';' }}{{ strip(m.text) }}{% if loop.last %}.{% endif %}{% endfor %}",
                   messages=messages) == "1:Q2;A."
    assert _render("{% if a == 1 %}one{% elif a in b and not c %}in{% else %}none{% endif %}{{ missing }}", a=2, b=[2], c=None) == "in"
    assert [text for text, learnt in compiled()(messages=messages, ask=True) if learnt] == ["A"]
    assert _render(TURNS, messages=messages[:1], ask=True).endswith("<|im_start|>assistant<|im_sep|>")


def test_constant_parts_are_computed_once():
    assert [node.value for node in parse("a{{ 'b' + upper('c') }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}{{ 2 if not 1 else 3 }}")] == ["abCd3"]


@pytest.mark.parametrize("template", ["{{ ''.__class__ }}", "{{ a.b.c }}", "{{ open('x') }}", "{{ (lambda: 1)() }}", "{{ 'a' * 9 }}", "{% for x in y %}",
                                      "{% if x %}a", "{% while x %}{% endwhile %}", "{{ a b }}", "{{ [x for x in y] }}", "{{ escape(text=1) }}"])
def test_templates_reach_nothing_else(template):
    with pytest.raises(TemplateError):
        _render(template, a={"b": "text"})
