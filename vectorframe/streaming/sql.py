"""Reference SQL of the streaming jobs.  Once every row has arrived, a
streaming job's answer is its batch counterpart's, so it shares that SQL;
the preparation of use rows has its own file beside this one."""

from __future__ import annotations

from importlib import resources

from ..plans.sql import reference_sql as batch_sql

# Streaming job -> the batch job whose final answer it shares.
SAME_AS_BATCH = {
    "stream_column_max_abs": "column_max_abs",
    "stream_digit_predictions": "mlp_predict",
    "stream_confusion_counts": "confusion_matrix",
    "stream_score_log_metrics": "score_log_metrics",
    "stream_ingest_lines": "ingest_lines",
}


def reference_sql(name: str) -> str | None:
    if name in SAME_AS_BATCH:
        return batch_sql(SAME_AS_BATCH[name])
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
