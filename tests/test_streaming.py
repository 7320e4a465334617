"""Streaming jobs end where the batch jobs end, whatever the grouping of
arrivals, and pick up after a stop from their checkpoints."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from vectorframe.operators import features as feat
from vectorframe.operators import validity
from vectorframe.plans import lines as line_jobs
from vectorframe.plans import readings
from vectorframe.session import table
from vectorframe.streaming import jobs, plans


def drop_files(df, folder: str, parts: list):
    """Write each filtered part of ``df`` as its own file in ``folder``, in order."""
    for i, cond in enumerate(parts):
        df.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        for f in os.listdir(os.path.join(folder, f"part{i:03d}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i:03d}", f), os.path.join(folder, f"arrival{i:03d}.parquet"))


def test_ingest_lines_with_late_headers_and_a_restart(spark, tiny_dir, scratch):
    lines = table(spark, tiny_dir, "load_lines")
    landing = os.path.join(scratch, "landing")
    h = F.pmod(F.xxhash64("line_id"), F.lit(3))
    # Line 1 of every file arrives last; the other lines arrive in three groups.
    parts = [(F.col("line_no") > 1) & (h == k) for k in range(3)] + [F.col("line_no") == 1]
    drop_files(lines, landing, parts[:2])
    out = os.path.join(scratch, "out")
    schema = lines.schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    jobs.start_ingest_lines(stream(), out)          # stops after the first two arrivals
    first = jobs.ingest_lines_result(spark, out).count()
    drop_files(lines, os.path.join(scratch, "more"), parts[2:])
    for f in sorted(os.listdir(os.path.join(scratch, "more"))):
        if f.endswith(".parquet"):
            os.rename(os.path.join(scratch, "more", f), os.path.join(landing, f.replace("arrival", "late")))
    jobs.start_ingest_lines(stream(), out)          # restarts from the checkpoint
    got = jobs.ingest_lines_result(spark, out)
    want = line_jobs.run_ingest_lines(lines, os.path.join(scratch, "batch"), "0")
    assert first < want.count()
    assert canonical(got.collect()) == canonical(want.collect())


def test_running_maxima_and_use_rows(spark, tiny_dir, scratch):
    days = table(spark, tiny_dir, "load_days")
    landing = os.path.join(scratch, "days")
    drop_files(days, landing, [F.col("day_id") % 2 == 0, F.col("day_id") % 2 == 1])

    def stream():
        return spark.readStream.schema(days.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    out = os.path.join(scratch, "max")
    jobs.start_column_max_abs(stream(), out)
    got = jobs.column_max_abs_result(spark, out)
    want = readings.column_max_abs(spark, tiny_dir)
    assert canonical(got.collect()) == canonical(want.collect())

    model = feat.fit_preparation(validity.valid_readings(days), fit_on="train")
    out2 = os.path.join(scratch, "use")
    jobs.start_embed_use_rows(stream(), model, out2)
    got2 = jobs.embedded_rows_result(spark, out2)
    want2 = readings.prepare_features_fit_on_train(spark, tiny_dir).filter("split = 'use'").drop("split")
    assert canonical(got2.collect()) == canonical(want2.collect())


def test_answers_read_a_snapshot_and_newer_updates_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 3)
    write = jobs._publish_updates(scratch, ["k"])
    for batch in range(8):
        rows = [(k, 100 * batch + k) for k in range(9) if k % 8 <= batch and (k + batch) % 2]
        write(spark.createDataFrame(rows, "k int, v int").coalesce(1), batch)
    want = {}
    for batch in range(8):
        want |= {k: 100 * batch + k for k in range(9) if k % 8 <= batch and (k + batch) % 2}
    latest = jobs.latest_updates(spark, scratch, ["k"])
    assert {r.k: r.v for r in latest.collect()} == want
    read = {f.split(scratch)[1].rsplit("/", 1)[0] for f in latest.inputFiles()}
    assert read == {"/snapshots/batch=000000005", "/updates/batch=000000006", "/updates/batch=000000007"}


def test_score_log_latest_wins_across_batches(spark, tiny_dir, scratch):
    from vectorframe.plans import scores

    log = table(spark, tiny_dir, "digit_scores")
    landing = os.path.join(scratch, "scores")
    # Later scores arrive first, so rescoring must replace by time, not by arrival.
    secs = F.unix_micros(F.col("scored_at").cast("timestamp"))
    cut = log.agg(F.percentile_approx(secs, 0.5)).collect()[0][0]
    drop_files(log, landing, [secs > cut, secs <= cut])
    out = os.path.join(scratch, "out")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.start_latest_scores(stream, out)
    got = jobs.score_log_metrics_result(spark, out)
    want = scores.score_log_metrics(spark, tiny_dir)
    assert canonical(got.collect()) == canonical(want.collect())


def test_digit_predictions_and_confusion_across_batches(spark, tiny_dir, scratch):
    from vectorframe.operators import neural
    from vectorframe.plans import digits

    images = table(spark, tiny_dir, "digit_images")
    landing = os.path.join(scratch, "images")
    drop_files(images, landing, [F.pmod(F.col("image_id"), F.lit(3)) == k for k in range(3)])
    net = neural.network_from_table(table(spark, tiny_dir, "mlp_layers"))

    def stream():
        return spark.readStream.schema(images.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    out = os.path.join(scratch, "preds")
    jobs.start_digit_predictions(stream(), net, out)
    got = spark.read.parquet(f"{out}/predictions")
    want = digits.scored(spark, tiny_dir).select("image_id", "probs", "prediction")
    assert canonical(got.collect()) == canonical(want.collect())

    out2 = os.path.join(scratch, "confusion")
    jobs.start_confusion_counts(stream(), net, out2)
    got2 = jobs.confusion_counts_result(spark, out2)
    want2 = digits.confusion_matrix(spark, tiny_dir)
    assert canonical(got2.collect()) == canonical(want2.collect())


class StopsBeforeRename:
    """A file system on which publishing fails after everything was written."""

    def __init__(self, fs):
        self.fs = fs

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def rename(self, source, target):
        raise InterruptedError("stopped before the rename")


@pytest.mark.parametrize("name", ["stream_ingest_lines", "stream_embed_use_rows", "stream_column_max_abs",
                                  "stream_confusion_counts", "stream_score_log_metrics"])
def test_stream_stopped_before_a_rename_goes_on(spark, tiny_dir, scratch, monkeypatch, name):
    """The tables are folders of part files here, as large ones are."""
    for t in ("load_lines", "load_days", "digit_images", "digit_scores", "mlp_layers"):
        table(spark, tiny_dir, t).repartition(2).write.parquet(f"{scratch}/{t}.parquet")
    job = getattr(plans, name)
    want = canonical(job(spark, scratch).collect())
    found = jobs.sinks._fs

    def stopping(session, path):
        fs, p = found(session, path)
        return StopsBeforeRename(fs), p

    monkeypatch.setattr(jobs.sinks, "_fs", stopping)
    with pytest.raises(Exception, match="stopped before the rename"):
        job(spark, scratch, f"{scratch}/out")
    monkeypatch.setattr(jobs.sinks, "_fs", found)
    assert canonical(job(spark, scratch, f"{scratch}/out").collect()) == want
