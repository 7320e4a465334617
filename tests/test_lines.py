"""Landed lines: ordered reading, headers and the cell grammar, on lines built here."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from vectorframe.operators import rows
from vectorframe.plans import lines as line_jobs
from vectorframe.sources.key_index import KeyIndex
from vectorframe.sources import lines as src

SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


def lines_frame(spark, files: dict[str, list[str]]):
    data, lid = [], 100
    for name, ls in files.items():
        for i, line in enumerate(ls, start=1):
            data.append((lid, name, i, line))
            lid += 1
    return spark.createDataFrame(data, SCHEMA)


def parsed(spark, files):
    return {r.line_id: r.values for r in src.parse_vectors(lines_frame(spark, files)).collect()}


def test_header_lines_dropped_wherever_they_repeat(spark):
    df = lines_frame(spark, {"d/train/a.csv": ["a,b", "1,2", "a,b", "3,4", "A,B"], "d/archive/b.txt": ["a,b"]})
    kept = sorted(r.line for r in src.drop_header_lines(df).collect())
    assert kept == ["1,2", "3,4", "A,B"]


def test_cell_grammar(spark):
    nan = float("nan")
    # Made-up lines, deliberately malformed, for this test.
    files = {
        "d/train/a.csv": [
            "h",
            "1,2,,",           # trailing empty cells are dropped
            " 1 ,\t2\r",       # cells are trimmed of control characters and spaces
            "1,,2",            # inner empty cell
            "1,x",
            "",
            "   ",
            "+4.5,.5,7.,1e3,-2E-1",
            "NaN,-Infinity,+Infinity,-NaN",
            "nan,1",           # case matters
            '"1",2',           # quoted
            "0x10,1",          # hexadecimal
            "−1,2",       # unicode minus
            "１,2",        # full-width digit
            "12..4,1",
            "-,1",
            "1,2, ",           # a trailing space is a cell, empty once trimmed
        ]
    }
    got = [v for _, v in sorted(parsed(spark, files).items())]
    assert got[0] == [1.0, 2.0]
    assert got[1] == [1.0, 2.0]
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None
    assert got[6] == [4.5, 0.5, 7.0, 1000.0, -0.2]
    assert math.isnan(got[7][0]) and got[7][1:3] == [-math.inf, math.inf] and math.isnan(got[7][3])
    assert all(v is None for v in got[8:])
    assert not any(isinstance(v, list) and nan in v for v in got[8:] if v)


def test_keyed_vectors_keep_names(spark):
    files = {"d/profiles/s.tsv": ["st-1\t1\t2", "ST-1 \t3\t", "st-2", "st-3\t1\tx"]}
    out = {r.name: r.values for r in src.parse_keyed_vectors(lines_frame(spark, files)).collect()}
    assert out == {"st-1": [1.0, 2.0], "ST-1 ": [3.0], "st-2": None, "st-3": None}


def test_typed_lines_reasons(spark):
    good = ",".join(["1"] * 12)
    files = {
        "d/train/a.csv": ["h", good, ",".join(["1"] * 11), "1," * 10 + "NaN,1", ",".join(["1"] * 11) + ",NaN", "x", ""],
        "d/archive/b.txt": ["\t".join(["2"] * 12)],
    }
    typed = {r.line_id: r for r in src.typed_lines(lines_frame(spark, files)).collect()}
    reasons = [typed[i].reason for i in sorted(typed)]
    assert reasons == [None, "cell_count", None, None, "not_a_number", "blank", None]
    assert typed[101].features == [1.0] * 11 and typed[101].targets == [1.0]
    assert math.isnan(typed[104].targets[0])
    assert typed[107].split == "archive"


def test_first_line_fails_without_line_one(spark):
    df = spark.createDataFrame([(1, "f.csv", 2, "x")], SCHEMA)
    with pytest.raises(Exception, match="no line 1"):
        src.first_line(df).collect()


def test_read_lines_restores_order_across_splits(spark, scratch):
    folder = os.path.join(scratch, "landed")
    os.makedirs(os.path.join(folder, "x", "train"))
    big = [f"{i},{i * 2}" + ("\r" if i % 7 == 0 else "") for i in range(5000)]
    with open(os.path.join(folder, "x", "train", "big.csv"), "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in ["c0,c1"] + big))
    with open(os.path.join(folder, "x", "train", "small.csv"), "w", newline="") as fh:
        fh.write("﻿h\n\n  \nh\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        out = src.read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in out:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert sorted(by_file) == ["x/train/big.csv", "x/train/small.csv"]
    big_lines = by_file["x/train/big.csv"]
    assert [big_lines[i] for i in range(1, len(big_lines) + 1)] == ["c0,c1"] + [b.rstrip("\r") for b in big]
    assert by_file["x/train/small.csv"] == {1: "﻿h", 2: "", 3: "  ", 4: "h"}


def test_line_index_is_dense(spark):
    files = {f"f{k}.csv": [f"{k}-{i}" for i in range(n)] for k, n in enumerate([5, 1, 12])}
    df = lines_frame(spark, files).repartition(4)
    out = rows.line_index(df, ranges=6).collect()
    order = sorted(out, key=lambda r: (r.file_name, r.line_no))
    assert [r.idx for r in order] == list(range(len(out)))


@pytest.mark.parametrize("ranges", [None, 1, 40])
def test_row_index_and_zip(spark, ranges):
    left = spark.range(0, 3000, 3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    idx = rows.row_index(left, "k", ranges=ranges).collect()
    assert sorted(r.idx for r in idx) == list(range(1000))
    assert all(r.idx == r.k // 3 for r in idx)
    right = left.select(F.col("k").alias("j"), F.col("v").alias("w"))
    z = rows.zip_rows(left, right, "k", "j").collect()
    assert all(r.left_id == r.right_id for r in z) and len(z) == 1000
    with pytest.raises(Exception, match="different numbers of rows"):
        rows.zip_rows(left, right.filter(F.col("j") > 0), "k", "j").collect()


@pytest.mark.parametrize("sep, name", [(",", "d/train/a.csv"), ("\t", "d/archive/a.txt")])
def test_very_long_lines_parse(spark, sep, name):
    cells = ["1.5"] * 50_000
    long_lines = [sep.join(cells), sep.join([*cells, "x"]), sep.join(cells) + sep * 50_000]
    got = parsed(spark, {name: ["header", *long_lines]})
    values = [got[i] for i in sorted(got)][-3:]
    assert values[0] == [1.5] * 50_000 and values[1] is None and values[2] == values[0]


def test_any_of_the_numbers_may_be_nan_or_infinite(spark, scratch):
    lines = [",".join(x if i == k else "1" for i in range(12)) for k in range(12) for x in ("NaN", "Infinity", "-Infinity")]
    df = lines_frame(spark, {"d/train/a.csv": ["h", *lines]})
    assert line_jobs.run_ingest_lines(df, f"{scratch}/typed", "0").count() == 36
    finite = src.typed_lines(df, finite=True).filter("reason IS NULL").count()
    assert finite == 3


def test_second_drop_adds_only_new_lines(spark, scratch):
    good = ",".join(["1"] * 12)
    df = lines_frame(spark, {"d/train/a.csv": ["h", good, good], "d/use/b.csv": ["h", good]})
    first = df.filter("file_name LIKE '%a.csv'")
    assert line_jobs.run_ingest_lines(first, f"{scratch}/typed", "0").count() == 2
    assert line_jobs.run_ingest_lines(df, f"{scratch}/typed", "1").count() == 3
    # Loaded again, in another session with other settings, and with nothing new.
    assert line_jobs.run_ingest_lines(df, f"{scratch}/typed", "1").count() == 3
    name = KeyIndex(spark, f"{scratch}/typed/_line_ids", "line_id", "line_id BIGINT").name
    spark.sql(f"DROP TABLE {name}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert line_jobs.run_ingest_lines(df, f"{scratch}/typed", "2").count() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_index_of_keys_is_matched_where_it_lies(spark, scratch):
    index = KeyIndex(spark, f"{scratch}/keys", "id", "id BIGINT", buckets=4)
    index.append(spark.range(100))
    new = index.unseen(spark.range(90, 110))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan, plan
    assert sorted(r.id for r in new.collect()) == list(range(100, 110))


def test_lines_survive_another_split_size_between_planning_and_reading(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.writelines(f"line {i}\n" for i in range(20_000))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "16k")
        df = src.read_lines(spark, scratch)
        spark.conf.set(key, "50k")
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {i + 1: f"line {i}" for i in range(20_000)}


def test_append_by_index_fails_on_unmatched(spark):
    vecs = spark.createDataFrame([(5, [1.0]), (9, [2.0])], "day_id bigint, features array<double>")
    vals = spark.createDataFrame([(0, 10.0), (1, 20.0)], "idx bigint, value double")
    out = {r.day_id: r.vector for r in rows.append_by_index(vecs, vals, "day_id").collect()}
    assert out == {5: [1.0, 10.0], 9: [2.0, 20.0]}
    with pytest.raises(Exception, match="unmatched"):
        rows.append_by_index(vecs, vals.filter("idx = 0"), "day_id").collect()
