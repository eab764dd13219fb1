"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints of 64 bits link when they differ in few bits. Of two linked
fingerprints, one 32-bit half differs in at most one bit. The code words of the
perfect Hamming code on 31 bits serve as anchors for each half: every value lies
within one bit of exactly one anchor, so a half within one bit of it lies within
two bits of that anchor. Each fingerprint goes to its own anchor and to all
anchors within two bits, and is compared only with the fingerprints at home there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.parts import keep_rows, numbered
from salescast.llm.staging import map_batches, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints at home at one anchor that one task compares; more are spread over several tasks.
HOME_ROWS = 20_000
#: Links gathered before they are thinned to a spanning forest.
_THIN_AT = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[part : part + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of each document's whole text as a signed long."""
    return _with_bits(documents.select(F.col("doc_id").cast("long"), "text"), shingle_words)


def _with_bits(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``rows`` of long columns and a last column ``text``, with the text's fingerprint ``bits`` in its place."""
    names = [*rows.columns[:-1], "bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(len(names) - 1)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))], names)

    return map_batches(rows, run, ", ".join(f"{name} long" for name in names))


def _near_flips() -> np.ndarray:
    """For each syndrome of the Hamming code, the bit changes of up to two bits that give a code word (0: unused)."""
    flips = np.zeros((32, 16), np.int64)
    for s in range(1, 32):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        flips[s] = [1 << s - 1, *pairs]
    return flips


_FLIPS = _near_flips()


def _syndrome(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for i in range(31):
        out ^= (values >> i & 1) * (i + 1)
    return out


def _anchored(nodes: DataFrame) -> DataFrame:
    """(anchor, home, node, bits): each fingerprint at its own anchor and at those within two bits, for both halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 20_000):
                batch = whole.slice(at, 20_000)
                node, bits = (np.asarray(batch.column(i)) for i in (0, 1))
                for half in (0, 1):
                    value = bits >> 32 * half & 0x7FFFFFFF
                    syndrome = _syndrome(value)
                    anchors = value[:, None] ^ _FLIPS[syndrome]
                    used = np.ones(anchors.shape, bool)
                    used[syndrome == 0, 1:] = False
                    row, column = np.nonzero(used)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[row, column] | half << 32), pa.array(column == 0), pa.array(node[row]), pa.array(bits[row])], ["anchor", "home", "node", "bits"]
                    )

    return map_batches(nodes, run, "anchor long, home boolean, node long, bits long")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that it is connected with."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, label[a], label[b])
        np.minimum.at(new, label[b], label[a])
        while (new != new[new]).any():
            new = new[new]
        if (new[a] == new[b]).all():
            tied = new != np.arange(len(nodes))
            return nodes[tied], nodes[new[tied]]
        label = new


def _linked(max_bits: int):
    """Compares, in rows sorted by anchor with those at home first, every row with the rows at home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held = None  # group, node and bits at home at the last group, which may go on
        total = 0

        def thinned() -> pa.RecordBatch:
            a, b = _forest(*(np.concatenate(x) for x in zip(*found)))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, salt, home, node, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            last = (anchor[-1], salt[-1])
            if held is not None:
                n = len(held[2])
                anchor, salt = np.concatenate([np.full(n, held[0]), anchor]), np.concatenate([np.full(n, held[1]), salt])
                home = np.concatenate([np.ones(n, bool), home])
                node, bits = np.concatenate([held[2], node]), np.concatenate([held[3], bits])
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])
            start = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            homes = np.add.reduceat(home.astype(np.int64), start)
            rows = np.flatnonzero(homes[group] > 0)
            for k in range(int(homes.max())):
                rows = rows[homes[group[rows]] > k]
                other = start[group[rows]] + k
                close = np.bitwise_count((bits[rows] ^ bits[other]).view(np.uint64)) <= max_bits
                close &= node[rows] != node[other]
                if close.any():
                    found.append((node[rows[close]], node[other[close]]))
                    total += int(close.sum())
                if total >= _THIN_AT:
                    kept = thinned()
                    found, total = [(np.asarray(kept.column(0)), np.asarray(kept.column(1)))], 0
            here = (anchor == last[0]) & (salt == last[1]) & home
            held = (*last, node[here], bits[here])
        if found:
            yield thinned()

    return run


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, home_rows: int = HOME_ROWS) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` holds long columns node and bits. Links that follow from others
    may be left out, so a group of copies gives about one link per node.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors within two bits of a half find differences of up to 3 bits")
    rows = staged(_anchored(nodes), "anchors")
    crowded = rows.where("home").groupBy("anchor").agg(F.ceil(F.count("*") / home_rows).cast("int").alias("parts")).where("parts > 1")
    crowded = staged(crowded, "crowded-anchors")
    if crowded.isEmpty():
        rows = rows.withColumn("salt", F.lit(0))
    else:
        # Each part gets a share of the rows at home and all others, so every comparison is still made.
        rows = rows.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
        near = rows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = near.withColumn("home", F.col("home") & (F.col("salt") == part))
    ordered = (
        rows.select("anchor", "salt", "home", "node", "bits")
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt", F.desc("home"))
    )
    return map_batches(ordered, _linked(max_bits), "a long, b long")


def _with_components(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``nodes`` (node, bits, ...) with the smallest node that each is linked with, itself included."""
    components = connected_components(near_links(nodes.select("node", "bits"), max_bits))
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    The component is the smallest ``doc_id`` reachable over links between
    fingerprints. Texts without words (also null ones) have fingerprint zero
    and link like others. Repeated rows come out each; a row without
    ``doc_id`` keeps its fingerprint and joins the component of its
    fingerprint, null if no row with an id has it.
    """
    prints = staged(fingerprints(documents, shingle_words), "fingerprints")
    nodes = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-fingerprints")
    nodes = _with_components(nodes, max_bits).select("bits", F.col("component").alias("component_id"))
    return prints.join(nodes, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: one with the smallest ``doc_id``.

    Rows without ``doc_id`` come last in this choice. Of rows that share the
    smallest ``doc_id`` one stays. Rows are numbered and stored first, so that
    each can be told from its copies; the choice is made by fingerprint, then by group,
    and read where the rows are stored: texts are not moved.
    """
    rows = numbered(documents.select(F.struct("*").alias("document")), "numbered-documents")
    prints = _with_bits(rows.select("row", F.col("document.doc_id").cast("long").alias("doc_id"), "document.text"), shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    nodes = staged(prints.groupBy("bits").agg(F.min("row").alias("node"), first), "distinct-fingerprints")
    kept = _with_components(nodes, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return keep_rows(rows, kept.select(F.col("first.row").alias("row"))).select("document.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
