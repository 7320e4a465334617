"""Streaming jobs: tables read as they grow, results kept current.

Every job is a Structured Streaming query with its own checkpoint folder, so
a stopped job restarts from its saved progress and state.  Outputs are made
exactly-once in one of two ways:

* the Parquet file sink, whose commit log records each micro-batch once;
* ``foreachBatch`` writing each micro-batch to a folder named after its batch
  id, published atomically; a batch replayed after a restart finds its folder
  already published and writes nothing twice.

The final answer of an aggregating job is read from its published updates:
each update carries the batch id, and the latest update of a key wins.  Every
``SNAPSHOT_EVERY`` batches the latest updates of all keys are written as a snapshot, so
an answer reads one snapshot and the few updates that are newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import metrics, neural, validity
from ..operators import features as feat
from ..sources import lines as src
from ..sources import sinks


SNAPSHOT_EVERY = 16


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream.  With ``name``, only the table
    ``name.parquet``, which is a file or a folder of part files.  The schema is taken
    from the files present."""
    if name and sinks.is_dir(spark, f"{folder}/{name}.parquet"):
        folder, name = f"{folder}/{name}.parquet", None
    reader = spark.read
    if name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if name:
        stream = stream.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(folder)


def _run(writer, out_dir: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def _tag(batch_id: int) -> str:
    """Folder of one micro-batch's output; read back, it becomes a ``batch`` column."""
    return f"batch={batch_id:09d}"


def _publish_updates(out_dir: str, key: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.commit(batch, f"{out_dir}/updates/{_tag(batch_id)}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            latest = _latest(batch.sparkSession, out_dir, key, _tag(batch_id))
            sinks.commit(latest, f"{out_dir}/snapshots/{_tag(batch_id)}")

    return write


def _latest(spark: SparkSession, out_dir: str, key: list[str], upto: str | None = None) -> DataFrame:
    """The latest update of every key with its ``batch``, from the last snapshot before
    ``upto`` and what came after it."""
    snapshots = [s for s in sinks.list_dirs(spark, f"{out_dir}/snapshots") if upto is None or s < upto]
    since = snapshots[-1] if snapshots else ""
    newer = [u for u in sinks.list_dirs(spark, f"{out_dir}/updates") if u > since and (upto is None or u <= upto)]
    updates = spark.read.option("basePath", f"{out_dir}/updates").parquet(*[f"{out_dir}/updates/{u}" for u in newer]) if newer else None
    if snapshots:
        # A snapshot's own folder is read directly, so its rows keep their own batch.
        held = spark.read.option("basePath", f"{out_dir}/snapshots/{since}").parquet(f"{out_dir}/snapshots/{since}").withColumnRenamed("since", "batch")
        updates = held if updates is None else updates.unionByName(held)
    cols = [c for c in updates.columns if c not in key and c != "batch"]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"), F.max("batch").alias("since"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols], "since")


def latest_updates(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """The latest published update of every key."""
    return _latest(spark, out_dir, key).drop("since")


# Running column maxima ---------------------------------------------------------

def start_column_max_abs(readings: DataFrame, out_dir: str, until_done: bool = True) -> StreamingQuery:
    """Per-split, per-position largest absolute value of valid readings, kept in
    the state store and published as updates.  Maxima only grow, so an earlier
    answer is never larger than a later one."""
    valid = validity.valid_readings(readings)
    cells = valid.select("split", F.posexplode("features").alias("pos", "x"))
    agg = cells.groupBy("split", "pos").agg(F.max(F.abs("x")).alias("max_abs"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_publish_updates(out_dir, ["split", "pos"]))
    return _run(writer, out_dir, until_done)


def column_max_abs_result(spark: SparkSession, out_dir: str) -> DataFrame:
    r = latest_updates(spark, out_dir, ["split", "pos"])
    return r.select("split", F.col("pos").cast("int").alias("pos"), "max_abs")


# Preparing use rows as they arrive ----------------------------------------------

def start_embed_use_rows(readings: DataFrame, model: feat.PreparedModel, out_dir: str,
                         until_done: bool = True) -> StreamingQuery:
    """Prepare arriving use rows with statistics fitted beforehand; invalid
    rows are quarantined with their reason."""
    use = readings.filter(F.col("split") == "use")

    def write(batch: DataFrame, batch_id: int) -> None:
        problems = validity.reading_problems(batch, "day_id")
        sinks.commit(problems, f"{out_dir}/quarantine/{_tag(batch_id)}")
        prepared = feat.apply_preparation(validity.valid_readings(batch), model, "day_id")
        sinks.commit(prepared.select("day_id", "label", "features"), f"{out_dir}/rows/{_tag(batch_id)}")

    return _run(use.writeStream.foreachBatch(write), out_dir, until_done)


# Scoring images as they arrive ---------------------------------------------------

def start_digit_predictions(images: DataFrame, net, out_dir: str, until_done: bool = True) -> StreamingQuery:
    """Append the network's prediction of every valid arriving image once."""
    valid = validity.valid_images(images)
    preds = neural.predict(valid, net).select("image_id", "probs", "prediction")
    writer = preds.writeStream.format("parquet").option("path", f"{out_dir}/predictions").outputMode("append")
    return _run(writer, out_dir, until_done)


def start_confusion_counts(images: DataFrame, net, out_dir: str, until_done: bool = True) -> StreamingQuery:
    """Running confusion counts of the network on valid, labelled test images."""
    valid = validity.valid_images(images).filter((F.col("split") == "test") & F.col("label").isNotNull())
    preds = neural.predict(valid, net, keep=["label"])
    counts = preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_publish_updates(out_dir, ["label", "prediction"]))
    return _run(writer, out_dir, until_done)


def confusion_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, out_dir, ["label", "prediction"])


# Score log with late rescoring ----------------------------------------------------

def start_latest_scores(scores: DataFrame, out_dir: str, until_done: bool = True) -> StreamingQuery:
    """Keep the latest score of each (image_id, model_tag) as streaming state;
    a late rescoring with a later scored_at (then score_id) replaces it,
    whatever the arrival order."""
    order = F.struct("scored_at", "score_id")
    latest = scores.groupBy("image_id", "model_tag").agg(
        F.max_by(F.struct("scored_at", "score_id", "label", "probs"), order).alias("s")
    )
    flat = latest.select("image_id", "model_tag", "s.scored_at", "s.score_id", "s.label", "s.probs")
    writer = flat.writeStream.outputMode("update").foreachBatch(_publish_updates(out_dir, ["image_id", "model_tag"]))
    return _run(writer, out_dir, until_done)


def score_log_metrics_result(spark: SparkSession, out_dir: str) -> DataFrame:
    from ..plans.scores import score_log_summary

    latest = latest_updates(spark, out_dir, ["image_id", "model_tag"])
    return score_log_summary(metrics.usable_scores(latest))


# Ingesting landed lines ------------------------------------------------------------

def start_ingest_lines(lines: DataFrame, out_dir: str, until_done: bool = True) -> StreamingQuery:
    """Ingest landed lines as they arrive into a typed table, quarantining bad lines.

    A CSV line can only be judged once its file's line 1 (the header) is known,
    and line 1 may arrive after other lines of its file.  Each micro-batch
    therefore publishes, under its batch id: the headers it brought, the typed
    rows and quarantined lines it could judge, and the lines still waiting for
    their header, which the next batch takes up.  All of it is plain DataFrame
    work; nothing is gathered per file."""
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        cols = ["line_id", "file_name", "line_no", "line"]
        sinks.commit(batch.filter(F.col("line_no") == 1).select("file_name", "line"), f"{out_dir}/headers/{tag}")
        earlier = [d for d in sinks.list_dirs(spark, f"{out_dir}/pending") if d < tag]
        todo = batch.select(*cols)
        if earlier:
            todo = todo.unionByName(spark.read.parquet(f"{out_dir}/pending/{earlier[-1]}").select(*cols))
        known = spark.read.parquet(f"{out_dir}/headers").select("file_name").distinct()
        kind = src.folder_kind()
        csv = kind.isin("train", "use")
        waiting = todo.filter(csv).join(known, "file_name", "left_anti")
        ready = todo.filter(kind == "archive").unionByName(todo.filter(csv).join(known, "file_name", "left_semi"))
        sinks.commit(waiting, f"{out_dir}/pending/{tag}")
        all_headers = spark.read.parquet(f"{out_dir}/headers").select("file_name", F.col("line").alias("header"))
        # Parsed once per micro-batch (a bounded amount), used by both outputs.
        typed = src.typed_lines(ready, headers=all_headers).persist()
        try:
            bad = typed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
            sinks.commit(bad, f"{out_dir}/quarantine/{tag}")
            good = typed.filter(F.col("reason").isNull()).select("line_id", "file_name", "split", "features", "targets")
            sinks.commit(good, f"{out_dir}/rows/{tag}")
        finally:
            typed.unpersist()

    return _run(lines.writeStream.foreachBatch(write), out_dir, until_done)


def ingest_lines_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select("line_id", "file_name", "split", "features", "targets")


def embedded_rows_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select("day_id", "label", "features")
