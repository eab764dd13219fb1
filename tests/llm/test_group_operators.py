"""Near-duplicate groups, source mix, packing and top-k against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from salescast.llm import mixing, packing, parts, simhash, topk, warc
from salescast.llm.components import connected_components


def brute_groups(prints):
    """Smallest reachable id for (id, fingerprint) pairs linked at up to 3 bits."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint_bits():
    words = "A b  C\td".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(2)]
    assert simhash.fingerprint("A b  C\td") == hashes[0] & hashes[1]
    assert simhash.fingerprint("x") == xxhash.xxh64_intdigest(b"x", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("home_rows", [simhash.HOME_ROWS, 2])
def test_all_close_fingerprints_are_linked(spark, home_rows):
    rng = random.Random(2)
    bits = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(5):
            bits.add(base)
            for k in rng.sample(range(64), rng.randrange(1, 5)):
                base ^= 1 << k
    prints = list(enumerate(sorted(bits)))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in prints]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), home_rows=home_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i, _ in prints} == brute_groups(prints)


def test_near_duplicate_groups(spark):
    text = " ".join(f"w{i}" for i in range(400))
    texts = {5: text, 3: text.upper(), 9: text, 7: None, 8: " ", 4: "alone among others", 6: "x"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(9, text, "x")], "doc_id long, text string, component_id string")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(3, 3), (4, 4), (5, 3), (6, 6), (7, 7), (8, 7), (9, 3), (9, 3)]
    assert {r.fingerprint for r in rows if r.doc_id in (7, 8)} == {"0" * 16}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(3, text)] * 50 + [(5, text), (None, text)] + [(None, "without an id")] * 20 + [(8, "alone among others"), (8, "same id but unlike")] + [(9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    kept = sorted(((r.doc_id, r.text or None) for r in simhash.drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(3, text), (None, "without an id"), (8, "alone among others"), (8, "same id but unlike"), (9, None)], key=str)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (100, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= unit * weight[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    share = [None, "a", "b", "é", "Z", "empty"]
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice([*share[:5], "a", "a", "a"]), "x") for i in range(800)]
    rows += [(900, None, "empty", "x"), (901, "", "a", "x"), (1, rows[1][1], rows[1][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)
    report = mixing.mix_report(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(report) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in report:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    expected = plain_targets(sizes)
    assert target.keys() == expected.keys()
    for source, t in expected.items():
        assert target[source] == pytest.approx(t) and abs(taken[source] - t) <= 60
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("text != ''").selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == sum(taken.values())
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", "word " * 5000] + ["the cat sat " * rng.randrange(1, 400) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    rows = packing.pack_documents(docs, packing.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    pieces = Counter()
    sequences = {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 2048 * r.piece and np.frombuffer(r.ids, "<u4").tolist() == part
        pieces[r.doc_id] += len(part)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == Counter({i: len(x) for i, x in enumerate(ids)})
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 2048 + 1
    assert packing.pack_documents(docs.limit(0), packing.tokenizer_file()).count() == 0


def test_checksums_are_those_of_the_packed_ids(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = packing.pack_documents(docs, packing.tokenizer_file()).collect()
    rows = packing.packed_sequences(spark, sf_dir).collect()
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in rows) == sorted((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed)


def test_smallest_piece_gives_way_to_two_that_fit_better():
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(6, size=700)] + 0.1 * rng.normal(size=(700, 8))).astype("float32")
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [None] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    got = topk.top_products(table, table.where("vec_id % 10 = 0")).collect()
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = []
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in got) == expected
    few = table.where("vec_id < 3 or vec_id >= 1000")
    assert len(topk.top_products(few, few).collect()) == 6
    assert topk.top_products(few.limit(0), few.limit(0)).count() == 0


def test_repeated_query_rows_are_searched_once(spark):
    vectors = np.random.default_rng(8).normal(size=(60, 4)).astype("float32")
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = [rows[0]] * 3 + [rows[1], (1, rows[2][1])]
    got = topk.top_products(table, spark.createDataFrame(asked, table.schema).repartition(2)).collect()
    expected = []
    for q, vector in ((0, 0), (1, 1), (1, 2)):
        scores = whole @ whole[vector]
        best = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:10]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_facts_reach_stored_rows_without_moving_them(spark):
    """Packing, archives and near-duplicate removal shuffle no texts, token ids or pages, whatever the size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    try:
        docs = spark.createDataFrame([(i, f"text {i % 7} " * 30, "x") for i in range(60)], "doc_id long, text string, row string").repartition(4)
        pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html")
        results = [packing.pack_documents(docs, packing.tokenizer_file()), simhash.drop_near_duplicates(docs), warc.with_revisits(pages)]
        for result in results:
            assert result.count()
            assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
        assert results[2].where("refers_to is not null").count() == 53
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_facts_of_several_parts(spark):
    rows = parts.numbered(spark.range(50).repartition(3), "rows")
    facts = rows.where("id % 3 = 0").selectExpr("row", "id * 10 as tenfold")
    assert {r.id: r.tenfold for r in parts.with_facts(rows, facts).collect()} == {i: None if i % 3 else 10 * i for i in range(50)}
    assert {r.id for r in parts.keep_rows(rows, facts).collect()} == set(range(0, 50, 3))
    assert parts.with_facts(rows, facts.limit(0)).where("tenfold is null").count() == 50


def test_queries_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=4 + i % 2).round(2).tolist() for i in range(80)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    whole = {i: np.pad(np.floor(1024 * np.array(v)), (0, 5 - len(v))).astype(int) for i, v in vectors.items()}
    want = [(q, rank, i, -s) for q in range(0, 80, 4) for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)]
    got = topk.top_products(table, table.where("vec_id % 4 = 0"), 5)
    assert sorted(tuple(r) for r in got.collect()) == want
