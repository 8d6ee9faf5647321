"""Exact duplicates, spelling variants and whitening against plain Python, on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm.equal_texts import find_slots, group_equal_texts, perfect_hash
from eventmart.llm.spellings import GROUPS, group_spellings, near_pairs, one_letter_apart
from eventmart.llm.whitening import principal_components, whiten, whole_vectors


def test_perfect_hash_uses_every_slot_once():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(n).encode()).digest() for n in range(5000)), np.uint8).reshape(-1, 32)
    levels = perfect_hash(digests)
    assert sorted(find_slots(levels, digests)) == list(range(5000))
    assert perfect_hash(digests[:0]) == [] and find_slots([], digests).max() == -1


@pytest.mark.parametrize("known", ["doc_id < 6", "true", "false", "doc_id % 2 = 0"])
def test_equal_texts(spark, known):
    texts = [(9, "a  b"), (2, "a\t\x0bb"), (7, "a b"), (3, "a b "), (4, None), (5, ""), (None, "a b"), (None, "z"), (8, "z"),
             (None, "alone"), (11, "same"), (11, "same"), (12, "x " * 50_000), (1, "x\n" * 50_000), (13, "a b")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], "doc_id long, text string, digest string, n int")
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        expected += [(i, first, len(ids), hashlib.sha256(text.encode()).digest()) for i in ids]
    got = [(r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in group_equal_texts(docs, F.expr(known)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert group_equal_texts(docs.limit(0), F.expr(known)).count() == 0


def test_texts_that_many_rows_hold(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "if(id % 3 = 0, 'copy', concat('text ', id div 2)) text")
    found = group_equal_texts(docs, F.col("doc_id") < 3000).groupBy("group_size").count().collect()
    sizes = Counter("copy" if n % 3 == 0 else n // 2 for n in range(6000))
    assert {r["group_size"]: r["count"] for r in found} == {
        size: size * sum(s == size for s in sizes.values()) for size in set(sizes.values())
    }


def _apart(word, other):
    deleted = {word[:i] + word[i + 1:] for i in range(len(word))}
    replaced = len(word) == len(other) and sum(a != b for a, b in zip(word, other)) == 1
    return replaced or other in deleted or word in {other[:i] + other[i + 1:] for i in range(len(other))}


def test_one_letter_apart():
    made = random.Random(1)
    words = ["".join(made.choices("abà", k=made.randint(0, 5))) for _ in range(150)]
    assert all(one_letter_apart(a, b) == _apart(a, b) for a in words for b in words)
    words = sorted({"".join(made.choices("abcà", k=6)) for _ in range(2500)})  # more than one step of products
    assert len(near_pairs(words)) == sum(_apart(a, b) for i, a in enumerate(words) for b in words[i + 1:])


def test_spelling_variants(spark):
    made = random.Random(2)
    bases = ["".join(made.choices("abcdeé", k=made.randint(4, 9))) for _ in range(60)] + ["q" * 600]
    words = []
    for base in bases:
        for _ in range(12):
            at, letter = made.randrange(len(base)), made.choice("abÀ")
            variant = made.choice([base, base[:at] + base[at + 1:], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1:]])
            words += [variant] * made.choice([1, 5, 9, 60, 400])
    made.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "1 2", words[0].upper().replace("É", "é")]
    counts = Counter(re.findall("[a-zÀ-ÿ]+", " ".join(filter(None, texts)).encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if _apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(t, "clash", 3) for t in texts], "text string, word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts) and GROUPS > 1
    assert group_spellings(docs.limit(0)).count() == 0


def test_principal_components_of_difficult_matrices():
    made = np.random.default_rng(3)
    turn = np.linalg.qr(made.normal(size=(40, 40)))[0]
    for values in (np.arange(40.0), [0.0] * 35 + [7.0] * 5, [1.0] * 39 + [1.0 + 1e-9], np.logspace(-12, 3, 40)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = principal_components(matrix, 4)
        assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12 * max(values))
        assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * max(values))
    assert principal_components(np.diag([2.0, 3.0]), 4)[0].tolist() == pytest.approx([3, 2])


def test_whitened_vectors(spark):
    made = np.random.default_rng(4)
    vectors = made.normal(size=(300, 6)) @ made.normal(size=(6, 6))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900 + n, vectors[5].tolist()) for n in range(200)]
    odd = [(1000, None), (1001, []), (1002, [1.0, None, 1, 1, 1, 1]), (1003, [float("inf")] * 6), (1004, [1.0] * 5)]
    odd = [(i, v and [None if c is None else float(c) for c in v]) for i, v in odd]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec long, v array<double>, x string")
    got = whiten(whole_vectors(table, "vec", "v")).toPandas().sort_values(["id", "component"])
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    different = np.unique(whole, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(different.T, bias=True))
    expected = (whole - sums / n) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert got.deviation.tolist() == np.repeat(((n * whole - sums) ** 2).sum(axis=1), 4).tolist()
    assert got.explained.tolist()[:4] == pytest.approx((values[::-1] / values.sum())[:4].tolist())
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1


def test_vectors_that_do_not_vary_enough(spark):
    def whitened(rows):
        table = spark.createDataFrame([(n, v) for n, v in enumerate(rows)], "n long, v array<double>")
        return whiten(whole_vectors(table, "n", "v")).collect()

    assert whitened([]) == [] and whitened([[1.0, 2.0]] * 3) == []
    assert [(r.id, r.component) for r in sorted(whitened([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]))] == [(0, 1), (1, 1), (2, 1)]
    assert {r.deviation for r in whitened([[1e12], [-1e12]])} == {None}
