"""Mixing sources to target weights, by nested hash thresholds.

Every document has a fixed place on a hash line. A source that is to give x
times its size takes all its documents floor(x) times, and once more those that
lie before a threshold. The threshold comes from histograms: sizes are summed by
source and hash bucket, the bucket in which the budget runs out is cut into
finer buckets, and so on until it holds single documents. Nothing is sorted, and
a smaller budget always takes a part of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.staging import broadcast_if_small, staged

#: Weights given to the sources in order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all documents.
TOTAL_SHARE = 1.5
#: Most copies of a document, and so the largest target as a multiple of a source.
MOST_COPIES = 2
_LEVELS, _LEVEL_BITS = 4, 12


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place() -> Column:
    """The document's place on the hash line, 48 bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _LEVELS * _LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with the ``target`` of each source.

    Sources in code point order, null last, weigh ``weights`` in turn. They share
    ``total_share`` of all sizes by weight; none gets more than ``most`` times its
    size, and what is left over is shared by weight among the others. One row
    per source passes the windows here, never documents.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((order - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    upwards = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        # What a unit of weight gets if all sources that fill up earlier are full.
        .withColumn("left", total_share * F.sum("source_size").over(everything) - F.sum("limit").over(upwards) + F.col("limit"))
        .withColumn("per_weight", F.col("left") / (F.sum("weight").over(everything) - F.sum("weight").over(upwards) + F.col("weight")))
        .withColumn("full", F.col("fills_at") <= F.col("per_weight"))
        .withColumn("share", F.min(F.when(~F.col("full"), F.struct("fills_at", "source", "per_weight"))).over(everything)["per_weight"])
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("share")).cast("double").alias("target"))
    )


def _thresholds(documents: DataFrame, **shares) -> DataFrame:
    """One row per source: its size and target, full copies, and the place before which documents come once more."""
    sized = staged(documents.select("source", _size().alias("size"), _place().alias("place")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    level = staged(
        source_targets(sizes, **shares)
        .withColumn("copies", copies.cast("int"))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix-targets",
    )
    for depth in range(1, _LEVELS + 1):
        bits = (_LEVELS - depth) * _LEVEL_BITS
        open_ = broadcast_if_small(level.select(F.col("source").alias("open_source"), F.col("prefix").alias("open_prefix")))
        inside = F.col("source").eqNullSafe(F.col("open_source")) & (F.shiftright("place", bits + _LEVEL_BITS) == F.col("open_prefix"))
        histogram = sized.join(open_, inside, "left_semi").groupBy("source", F.shiftright("place", bits).alias("bucket")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        histogram = histogram.withColumn("before", before).select(F.col("source").alias("of"), "bucket", "before", "size")
        # The bucket in which the budget runs out; the last one if it never does.
        reached = level.join(histogram, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("budget")), "left")
        last = F.max(F.struct(F.coalesce("bucket", F.lit(0)).alias("bucket"), F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("size", F.lit(0)).alias("size")))
        level = staged(
            reached.groupBy("source", "source_size", "target", "copies", "budget")
            .agg(last.alias("last"))
            .select("source", "source_size", "target", "copies", (F.col("budget") - F.col("last.before")).alias("budget"), F.col("last.bucket").alias("prefix"), F.col("last.size").alias("bucket_size")),
            "mix-thresholds",
        )
    # The document on the boundary comes too if the mix is then nearer to the target.
    return level.select("source", "source_size", "target", "copies", (F.col("prefix") + F.when(2 * F.col("budget") > F.col("bucket_size"), 1).otherwise(0)).alias("cut"))


def _with_copies(documents: DataFrame, rows: DataFrame, **shares) -> DataFrame:
    """``rows`` (doc_id, text and source besides others) with size, source figures and number of copies."""
    cuts = broadcast_if_small(staged(_thresholds(documents, **shares), "mix-cuts").withColumnRenamed("source", "cut_source"))
    extra = (F.col("place") < F.col("cut")).cast("int")
    placed = rows.withColumns({"size": _size(), "place": _place()}).drop("text")
    return placed.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).withColumn("n", F.col("copies") + extra)


def mix_report(documents: DataFrame, **shares) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes of it.

    Null texts have size 0; documents without a source form a source of their
    own. Equal rows share a place, so they are taken together or not at all.
    """
    rows = _with_copies(documents, documents.select("doc_id", "text", "source"), **shares)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("n") * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame, **shares) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as the mix takes it."""
    rows = _with_copies(documents, documents.select(F.struct("*").alias("document"), "doc_id", "text", "source"), **shares)
    return rows.select("document", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select("document.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes from each, with sources weighing 3, 1 and 2 in turn."""
    return mix_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
