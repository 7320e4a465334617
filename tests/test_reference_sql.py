"""Every job that has reference SQL beside it returns what the SQL returns."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from vectorframe.plans import digits, lines, readings, scores, workers
from vectorframe.plans.sql import reference_sql
from vectorframe.streaming import plans as streams
from vectorframe.streaming.sql import reference_sql as stream_sql

JOBS = {
    name: getattr(module, name)
    for module in (readings, digits, lines, scores, workers)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and reference_sql(name) is not None
}


STREAMS = {
    name: getattr(streams, name)
    for name in dir(streams)
    if name.startswith("stream_") and stream_sql(name) is not None
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, name):
    assert_same(JOBS[name](spark, small_dir), reference_sql(name), small_dir)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_reference_sql(spark, small_dir, name):
    assert_same(STREAMS[name](spark, small_dir), stream_sql(name), small_dir)
