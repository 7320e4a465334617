"""The streaming jobs run over a folder of tables until every row present has
arrived, returning their final answer.  A run stopped half way goes on when it is
started again with its ``out_dir``; without one, each run has a fresh folder under
the session's working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import neural, validity
from ..session import table, work_dir
from . import jobs


def stream_column_max_abs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-split column maxima of the readings."""
    out = out_dir or work_dir(spark, "stream_column_max_abs")
    jobs.start_column_max_abs(jobs.table_stream(spark, tables_dir, "load_days"), out)
    return jobs.column_max_abs_result(spark, out)


def stream_embed_use_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Use readings prepared as they arrive, with every statistic from the train rows."""
    out = out_dir or work_dir(spark, "stream_embed_use_rows")
    valid = validity.valid_readings(table(spark, tables_dir, "load_days"))
    model = feat.fit_preparation(valid, fit_on="train")
    jobs.start_embed_use_rows(jobs.table_stream(spark, tables_dir, "load_days"), model, out)
    return jobs.embedded_rows_result(spark, out)


def stream_digit_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the given network appended once per arriving valid image."""
    out = out_dir or work_dir(spark, "stream_digit_predictions")
    net = neural.network_from_table(table(spark, tables_dir, "mlp_layers"))
    jobs.start_digit_predictions(jobs.table_stream(spark, tables_dir, "digit_images"), net, out)
    return spark.read.parquet(f"{out}/predictions")


def stream_confusion_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running confusion counts of the given network on held-out images."""
    out = out_dir or work_dir(spark, "stream_confusion_counts")
    net = neural.network_from_table(table(spark, tables_dir, "mlp_layers"))
    jobs.start_confusion_counts(jobs.table_stream(spark, tables_dir, "digit_images"), net, out)
    return jobs.confusion_counts_result(spark, out).select("label", "prediction", F.col("n").cast("bigint"))


def stream_score_log_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-model metrics from the latest score of each image, as scores stream in."""
    out = out_dir or work_dir(spark, "stream_score_log_metrics")
    jobs.start_latest_scores(jobs.table_stream(spark, tables_dir, "digit_scores"), out)
    return jobs.score_log_metrics_result(spark, out)


def stream_ingest_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines ingested as they arrive into the typed table."""
    out = out_dir or work_dir(spark, "stream_ingest_lines")
    jobs.start_ingest_lines(jobs.table_stream(spark, tables_dir, "load_lines"), out)
    return jobs.ingest_lines_result(spark, out)
