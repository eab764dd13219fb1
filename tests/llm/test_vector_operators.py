"""Whitening, hard negatives and packing along a curve against plain versions."""

from __future__ import annotations

import itertools
from types import SimpleNamespace

import numpy as np
import pytest

from salescast.llm import curve, negatives, tokens, whitening
from salescast.llm.packing import tokenizer_file
from salescast.llm.tokens import WordTokenizer, read_tokenizer


def test_rank_one_updates_give_the_eigendecomposition():
    rng = np.random.default_rng(3)
    rows = (1000 * rng.normal(size=(300, 12)) * np.linspace(0.01, 1, 12)).astype(np.int64) + 10**6
    rows[50:90], rows[:, 4] = rows[3], rows[:, 5]  # copies, and a direction without variance
    one, two = whitening.Spectrum(12), whitening.Spectrum(12)
    for part in np.split(rows[:200], [1, 5, 9, 100]):
        one.add(part)
    two.add(rows[200:])
    one.merge(two)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert one.n == 300 and (one.sums == rows.sum(axis=0)).all()
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-12 * np.abs(scatter).max())


def test_whitening(spark):
    rng = np.random.default_rng(5)
    rows = (500 * rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.int64) + 100_000
    rows[100:150] = rows[7]
    table = [(i, r.tolist(), 1.5) for i, r in enumerate(rows)] + [(900, None, 0.0), (901, [1, None], 0.0)]
    vectors = spark.createDataFrame(table, "vec_id int, embedding array<long>, whitened double").repartition(40)
    got = whitening.whiten(vectors, 4).collect()
    values, basis = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert len(got) == 4 * len(rows)
    deviation = ((rows * 400 - rows.sum(axis=0)) ** 2).sum(axis=1)
    signs = {}
    for r in got:
        want = (rows[r.vec_id] - rows.mean(axis=0)) @ basis[:, -r.component] / values[-r.component] ** 0.5
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert (r.n, r.deviation) == (400, deviation[r.vec_id])
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [5, 7]) for i in range(9)], "vec_id long, embedding array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    short = spark.createDataFrame([(1, [3]), (2, []), (3, [3, 4])], "vec_id long, embedding array<long>")
    assert {r.component for r in whitening.whiten(short).collect()} == {1, 2}


@pytest.mark.parametrize("reach, width", [(256, 64), (256, 1500), (10**5, 9), (10**11, 3)])
def test_scores_from_residues_are_exact(reach, width):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-reach, reach + 1, (n, width)) for n in (5, 7))
    b[0] = a[0]
    want = np.clip(a.astype(object) @ b.astype(object).T, -(2**63) + 1, 2**63 - 1)
    assert (negatives.exact_products(negatives.ResidueMatrix(a), negatives.ResidueMatrix(b)) == want.astype(np.int64)).all()


def plain_negatives(rows, anchors):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    out = []
    for a, v, label in [r for r in rows if r[0] in anchors]:
        scored = sorted((-int(v @ w), i, other) for i, w, other in rows if i != a)
        for place, (p, positive, _) in enumerate([s for s in scored if s[2] == label][:5], 1):
            inside = [(i, -n) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(a, positive, rank, i, -p, n, place) for rank, (i, n) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 5))
    rows = [(i, (centres[i % 4] + rng.normal(size=5)).round(2).tolist(), i % 3) for i in range(300)]
    rows[40:60] = [(i, rows[0][1], i % 2) for i in range(40, 60)]  # ties
    odd = [(500, None, 1), (501, [0.5, None], 1), (502, [float("nan")] * 5, 1), (503, [9.0] * 5, None), (None, [9.0] * 5, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    anchors = table.where("vec_id % 10 = 0")
    got = negatives.hard_negatives(table, anchors.union(anchors.limit(5)))
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, range(0, 300, 10))
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_highest_of_a_row_takes_ties_in_order():
    scores = np.array([[5, 7, 7, 1, 7], [1, 2, 3, 4, 5]])
    allowed = np.array([[1, 1, 1, 1, 0], [0, 0, 0, 0, 1]], bool)
    row, column = negatives.highest(scores, allowed, 2)
    assert list(zip(row, column)) == [(0, 1), (0, 2), (1, 4)]


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = curve.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check_packing(rows, texts, capacity):
    """Every document comes back whole, and sequences are filled without gaps."""
    tokenizer = WordTokenizer(read_tokenizer(tokenizer_file()))
    pieces, filled = {}, {}
    for r in rows:
        pieces.setdefault((r.doc_id, r.sequence_id if r.doc_id is None else None), []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in filled.values():
        spans.sort()
        assert [at for at, _ in spans] == np.cumsum([0] + [n for _, n in spans])[:-1].tolist()
    lengths = [sum(n for _, n in filled[s]) for s in sorted(filled)]
    assert sorted(filled) == list(range(len(filled))) and set(lengths[:-1]) <= {capacity} and lengths[-1:] <= [capacity]
    for doc_id, text in texts.items():
        parts = sorted(pieces[doc_id, None], key=lambda r: r.start)
        ids = b"".join(r.ids for r in parts)
        assert ids == tokenizer.encode(text) + b"\1\0\0\0" and {r.doc_tokens for r in parts} == {len(ids) // 4}


def test_packing_along_the_curve(spark):
    rng = np.random.default_rng(2)
    topics = [["".join(rng.choice(list("aeioulnrstdm"), 6)) for _ in range(20)] for _ in range(4)]  # four invented vocabularies
    texts = {i: " ".join(rng.choice(topics[i % 4], rng.integers(1, 60))) for i in range(300)} | {400: None, 401: "", 402: "long " * 3000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, ids string").repartition(5)
    rows = curve.pack_along_curve(docs, tokenizer_file(), capacity=256).collect()
    check_packing(rows, texts, 256)
    starts = {r.doc_id: 256 * r.sequence_id + r.offset for r in rows if r.start == 0 and r.doc_id < 300}
    assert neighbours_alike(sorted(starts, key=starts.get)) > 2 * neighbours_alike(rng.permutation(300).tolist())


def neighbours_alike(order):
    """How many documents have the same topic as the one before them."""
    return sum(a % 4 == b % 4 for a, b in zip(order, order[1:]))


def test_packing_copies_and_nothing_along_the_curve(spark):
    docs = spark.createDataFrame([(1, "the same text")] * 500, "doc_id long, text string").repartition(7)
    rows = curve.pack_along_curve(docs, tokenizer_file(), capacity=64).collect()
    assert sum(r.length for r in rows) == 500 * rows[0].doc_tokens
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) and max(r.offset + r.length for r in rows) == 64
    assert curve.pack_along_curve(docs.limit(0), tokenizer_file()).count() == 0


def test_tokenizer_keeps_a_bounded_number_of_words():
    tokenizer = WordTokenizer(read_tokenizer(tokenizer_file()))
    # Numbers made up for the test, as texts full of rare words hold them.
    for first in range(0, 300_000, 1000):
        tokenizer.encode(" ".join(map(str, range(first, first + 1000))))
    assert len(tokenizer._ids) <= 250_000


def test_tokenizer_remembers_words_that_keep_coming(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 400)
    tokenizer, encoded = WordTokenizer(read_tokenizer(tokenizer_file())), []
    model = tokenizer._model
    tokenizer._model = SimpleNamespace(tokenize=lambda word: encoded.append(word) or model.tokenize(word))
    # Rare words made up for the test, each met once.
    rare = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=4)]
    for first in range(0, len(rare), 64):
        tokenizer.encode("common " + " ".join(rare[first : first + 64]))
        assert len(tokenizer._ids) + len(tokenizer._older) <= 400
    assert encoded.count("common") == 1 and len(encoded) == len(rare) + 1
