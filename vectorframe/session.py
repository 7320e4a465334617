"""Where jobs keep their outputs and intermediate tables.

Jobs never write to machine-local temporary folders on a cluster.  They use
the shared folder named by ``spark.checkpoint.dir`` (or the one set through
``SparkContext.setCheckpointDir``).  Only a session with a local master and
neither setting gets a fresh folder of its own, which is then registered as
its checkpoint folder so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep their outputs and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="vectorframe-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/vectorframe/{job}-{uuid.uuid4().hex[:12]}"


def sized(small: DataFrame) -> DataFrame:
    """``small`` written to the working folder and read back.  Spark then knows its
    size in bytes, broadcasts it in joins up to its own limit, and joins by shuffling
    beyond that."""
    path = work_dir(small.sparkSession, "sized")
    small.write.parquet(path)
    return small.sparkSession.read.parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``tables_dir/name.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
