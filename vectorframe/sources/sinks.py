"""Committed writers and the text export formats.

``commit`` publishes an output folder atomically: Spark writes it under a
hidden staging name beside the target (``_staging-<id>``, which Spark
and Hive readers skip) and the finished folder is then renamed into place
through the Hadoop file system.  A reader therefore sees either nothing or the
whole output, and a run that stops half way leaves no partial output under the
target name.  A rerun finds the published folder and leaves it as it is;
stale staging folders of stopped runs are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import col, vector_text


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def commit(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
           single_file: bool = False, if_exists: str = "keep") -> bool:
    """Write ``df`` to ``path`` atomically.  Returns False when ``path`` already
    existed: with ``if_exists='keep'`` it is left untouched, with ``'fail'``
    an error is raised before anything is written."""
    spark = df.sparkSession
    if path_exists(spark, path):
        if if_exists == "fail":
            raise FileExistsError(f"output {path} already exists")
        return False
    # The name holds no "=": readers take such folders for partitions, hidden or not.
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst):
        raise FileExistsError(f"could not publish {path}")
    return True


def number_text(x) -> Column:
    """A double printed so that reading it back gives the same double."""
    return col(x).cast("string")


def labeled_text(label, features) -> Column:
    """``(label,[a,b,c])``."""
    return F.concat(F.lit("("), number_text(label), F.lit(","), vector_text(features), F.lit(")"))
