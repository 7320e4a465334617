"""Structured Streaming variants of the batch jobs: incremental ingestion,
running statistics and scoring, restartable from their checkpoints."""
