"""Session-scoped settings and scratch locations.

Jobs that write intermediate files (staging directories, checkpoints, table
locations) put them under the shared folder named by ``spark.checkpoint.dir``,
so that every executor and a restarted driver see the same files.  Only a local
session without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job files, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which
    is then recorded in the session; a cluster session without it is an error,
    because a machine-local folder is invisible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="landfall-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a Parquet input table inside a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one Parquet input table from a folder of tables."""
    return spark.read.parquet(table_path(sf_dir, name))


def materialized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared job folder and read back, for results that several steps use."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
