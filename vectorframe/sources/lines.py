"""Landed delimited text files: reading them as ordered lines, headers, parsing.

Landed files come in folders that say what they hold: ``/train/`` and
``/use/`` hold comma-separated ``.csv`` files with a header line first,
``/archive/`` holds tab-separated ``.txt`` files without a header, and
``/profiles/`` holds tab-separated ``.tsv`` lines of a station name and
numbers.  A lines table has ``line_id`` (unique, rising with landing order),
``file_name``, ``line_no`` (1-based within the file) and ``line``.

A file's header is its line 1, and every line of the file exactly equal to it
is dropped, wherever it stands.  Headers are one row per file; they are joined
to the lines by file name, broadcast up to Spark's own size limit, so that a file holding a large share of all lines never lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import line_cells, parse_line
from ..functions.vectors import INF, feature_slice, target_slice
from ..session import sized, work_dir

N_FEATURES = 11
N_CELLS = 12


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: (file_name relative to the
    folder, line_no from 1, line).  Lines end at a line feed; a carriage
    return before it is removed; nothing else changes.

    Line numbers do not depend on how files are split for reading: one scan
    writes each line with its file, the start of its split and its position in
    the task's output.  From that table each split is counted, and a running
    total over the splits of a file (one row per split) gives every split its
    first line number.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value"),
    )
    scanned = work_dir(spark, "scanned_lines")
    tagged.write.parquet(scanned)
    tagged = spark.read.parquet(scanned)
    blocks = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_mid").alias("_first"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    from pyspark.sql import Window

    file_w = Window.partitionBy("_path")
    before = file_w.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The line reader drops a UTF-8 byte-order mark at the start of a file.  The
    # file's size tells whether there was one: it exceeds the bytes of its lines
    # and line feeds by 3 (or by 2 when the last line has no line feed).
    offsets = blocks.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        (F.col("_size") - F.sum("_bytes").over(file_w)).isin(2, 3).alias("_bom"),
    )
    small = sized(offsets)
    root = _qualified(spark, folder) + "/"
    # The scan reports percent-encoded URIs; decode them ('+' stays '+') and
    # drop the scheme and authority before cutting off the folder.
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    line_no = F.col("_off") + F.col("_mid") - F.col("_first") + 1
    text = F.regexp_replace("value", "\r\\z", "")
    return tagged.join(small, ["_path", "_block"]).select(
        rel.alias("file_name"),
        line_no.alias("line_no"),
        F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit("\ufeff"), text)).otherwise(text).alias("line"),
    )


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    q = fs.makeQualified(p).toUri().getPath()
    return q.rstrip("/")


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header): line 1 of each file that has one."""
    return lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))


def first_line(lines: DataFrame) -> DataFrame:
    """One row per file: its line 1 exactly as stored; a file without line 1 fails the job."""
    files = lines.select("file_name").distinct()
    firsts = sized(headers(lines))
    joined = files.join(firsts, "file_name", "left")
    return joined.select(
        "file_name",
        F.when(F.col("header").isNull(), F.raise_error(F.concat(F.lit("file has no line 1: "), F.col("file_name"))))
        .otherwise(F.col("header"))
        .alias("line"),
    )


def without_headers(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Lines of the given files minus those equal to their file's line 1
    (taken from ``known`` (file_name, header) when given)."""
    hdr = sized(headers(lines) if known is None else known)
    joined = lines.join(hdr, "file_name", "left")
    is_header = F.col("header").isNotNull() & (F.col("line") == F.col("header"))
    return joined.filter(~is_header).drop("header")


def is_csv(file_col: str = "file_name") -> Column:
    return F.col(file_col).endswith(".csv")


def folder_kind(file_col: str = "file_name") -> Column:
    """'train', 'use', 'archive', 'profiles' or null, from the file's folder."""
    f = F.col(file_col)
    return (
        F.when(f.contains("/train/"), F.lit("train"))
        .when(f.contains("/use/"), F.lit("use"))
        .when(f.contains("/archive/"), F.lit("archive"))
        .when(f.contains("/profiles/"), F.lit("profiles"))
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.csv' files without their header lines."""
    return without_headers(lines.filter(is_csv())).select("line_id", "file_name", "line")


def _parse_by(sep_col: Column, line: str = "line") -> Column:
    return F.when(sep_col == ",", parse_line(line, ",")).otherwise(parse_line(line, "\t"))


def _cells_by(sep_col: Column, line: str = "line") -> Column:
    return F.when(sep_col == ",", line_cells(line, ",")).otherwise(line_cells(line, "\t"))


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Non-header lines of '.csv' (comma) and '.txt' (tab) files with their
    ``values``, null when the line does not parse.  Keeps file_name, line_no."""
    csv = without_headers(lines.filter(is_csv())).withColumn("_sep", F.lit(","))
    txt = lines.filter(F.col("file_name").endswith(".txt")).withColumn("_sep", F.lit("\t"))
    both = csv.unionByName(txt)
    return both.select("line_id", "file_name", "line_no", _parse_by(F.col("_sep")).alias("values"))


def parse_keyed_vectors(lines: DataFrame) -> DataFrame:
    """Station profile lines: (line_id, name, values) with the name exactly as written."""
    prof = lines.filter(F.col("file_name").contains("/profiles/"))
    rest = F.coalesce(F.get(F.split(F.col("line"), "\t", 2), 1), F.lit(""))
    return prof.select(
        "line_id",
        F.split(F.col("line"), "\t", 2)[0].alias("name"),
        parse_line(rest, "\t").alias("values"),
    )


def training_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of '/train/' and '/use/' files whose values are not null."""
    kind = folder_kind()
    return parsed.filter(kind.isin("train", "use") & F.col("values").isNotNull())


def feature_slices(parsed: DataFrame, n_outputs: int = 1) -> DataFrame:
    return training_lines(parsed).select("line_id", feature_slice("values", n_outputs).alias("features"))


def target_slices(parsed: DataFrame) -> DataFrame:
    """Targets after the first ``d`` cells, ``d`` = width of the first train line minus 1."""
    rows = training_lines(parsed)
    first = rows.filter(folder_kind() == "train").orderBy("line_id").select(F.size("values")).limit(1).collect()
    if not first:
        raise ValueError("no parsed train line")
    d = int(first[0][0]) - 1
    return rows.select("line_id", target_slice("values", d).alias("targets"))


def line_problem(values: Column, cells: Column, finite: bool) -> Column:
    """Why a parsed line cannot become a reading, or null when it can.  With
    ``finite``, NaN and infinite features are a problem too."""
    not_finite = F.exists(F.slice(values, 1, N_FEATURES), lambda x: F.isnan(x) | (F.abs(x) == INF))
    return (
        F.when(F.size(cells) == 0, F.lit("blank"))
        .when(values.isNull(), F.lit("not_a_number"))
        .when(F.size(values) != N_CELLS, F.lit("cell_count"))
        .when(F.lit(finite) & not_finite, F.lit("not_finite"))
    )


def typed_lines(lines: DataFrame, kinds: tuple[str, ...] = ("train", "use", "archive"),
                headers: DataFrame | None = None, finite: bool = False) -> DataFrame:
    """Data lines of the given folder kinds with ``split``, ``features``,
    ``targets`` and ``reason`` (null for valid lines).  Headers of '.csv'
    files are dropped; archive files are tab-separated and have none.  With
    ``finite``, only lines with finite features are valid."""
    kind = folder_kind()
    picked = lines.filter(kind.isin(*kinds)).withColumn("split", kind)
    csv = without_headers(picked.filter(F.col("split") != "archive"), headers).withColumn("_sep", F.lit(","))
    tsv = picked.filter(F.col("split") == "archive").withColumn("_sep", F.lit("\t"))
    both = csv.unionByName(tsv).withColumn("_cells", _cells_by(F.col("_sep")))
    both = both.withColumn("_values", _parse_by(F.col("_sep")))
    problem = line_problem(F.col("_values"), F.col("_cells"), finite)
    return both.select(
        "line_id",
        "file_name",
        "line_no",
        "split",
        F.slice("_values", 1, N_FEATURES).alias("features"),
        F.slice("_values", N_CELLS, 1).alias("targets"),
        problem.alias("reason"),
    )
