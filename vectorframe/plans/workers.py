"""Jobs over ``worker_params``: per-worker copies of a network before averaging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import params
from ..session import table


def average_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workers' copies merged by element-wise averaging, per round and unit."""
    return params.average_parameters(table(spark, tables_dir, "worker_params"))


def worker_param_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each worker's copy from its round's average."""
    return params.worker_param_drift(table(spark, tables_dir, "worker_params"))
