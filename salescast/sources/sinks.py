"""Where derived tables and checkpoints live, and how they are replaced.

Locations come from the session: derived tables go under
``spark.sql.warehouse.dir`` (or ``spark.salescast.output.dir`` when set),
and lineage cuts use the cluster's shared ``spark.checkpoint.dir``. A local
session without a checkpoint folder gets a fresh one of its own; a cluster
session must name a shared one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.salescast.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder of the tables this package writes."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salescast"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext.

    Uses the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a private folder; on a cluster the setting is required
    because executors must all reach it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="salescast-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where several models read the same prepared series: a lost executor
    then re-reads the checkpoint instead of recomputing the whole
    preparation from raw sales.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _completed_at(spark: SparkSession, folder: str) -> int:
    """When the version in ``folder`` was completed, by the mark that Spark writes last; 0 if it was not."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(mark).getModificationTime() if files.exists(mark) else 0


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The two places for versions of the table at ``path``, the current one last."""
    return sorted((_completed_at(spark, folder), folder) for folder in (f"{path}/version-1", f"{path}/version-2"))


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    completed, folder = _versions(spark, path)[-1]
    if not completed:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back.

    Two versions take turns: the older one is overwritten, and the new one
    becomes current at the moment its write is complete. If the write fails,
    the table stays as it was. Reruns on the same input leave the same rows.
    """
    spark = df.sparkSession
    _, folder = _versions(spark, path)[0]
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
