"""Jobs over landed text lines (``load_lines``) and over landed files.

See :mod:`vectorframe.sources.lines` for the file kinds and the header and
cell rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import parse_line
from ..functions.vectors import INF
from ..operators import cluster, rows, validity
from ..operators import features as feat
from ..session import table, work_dir
from ..sources import lines as src
from ..sources import sinks
from ..sources.key_index import KeyIndex


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "load_lines")


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files under ``folder`` with its file and 1-based position."""
    return src.read_lines(spark, folder)


def first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line 1 of every landed file."""
    return src.first_line(_lines(spark, tables_dir))


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed CSV files without the header lines, wherever they repeat."""
    return src.drop_header_lines(_lines(spark, tables_dir))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of every line in (file_name, line_no) order."""
    lines = _lines(spark, tables_dir).select("line_id", "file_name", "line_no")
    return rows.line_index(lines).select("line_id", "idx")


def parse_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric vectors of CSV and archive lines, null for lines that do not
    parse; those lines are also written to a quarantine table."""
    parsed = src.parse_vectors(_lines(spark, tables_dir))
    out = work_dir(spark, "parse_vectors")
    bad = parsed.filter(F.col("values").isNull()).select("line_id", "file_name", "line_no")
    sinks.commit(bad, f"{out}/quarantine")
    return parsed.select("line_id", "values")


def parse_keyed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station profile lines as a station name and a vector."""
    return src.parse_keyed_vectors(_lines(spark, tables_dir))


def feature_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed train and use lines without their last (target) cell."""
    return src.feature_slices(src.parse_vectors(_lines(spark, tables_dir)))


def target_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed train and use lines after the feature width of the first train line."""
    return src.target_slices(src.parse_vectors(_lines(spark, tables_dir)))


def run_ingest_lines(lines: DataFrame, table_path: str, drop_id: str) -> DataFrame:
    """Load one drop of landed lines into the typed table at ``table_path``.

    Valid lines are published as ``rows/drop=<drop_id>``, partitioned by split, unless an
    earlier drop brought the same line_id, so a drop that overlaps another one adds nothing
    twice, and one that was loaded before is left as it is.  Invalid lines go to
    ``_quarantine/drop=<drop_id>`` with their reason.

    The line_ids of earlier drops are kept in an index, which a new drop is matched with
    without shuffling it.  A drop enters the index when the next one is loaded; a load
    that stops half way is made up for then."""
    spark, rows = lines.sparkSession, f"{table_path}/rows"
    typed = src.typed_lines(lines)
    bad = typed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    sinks.commit(bad, f"{table_path}/_quarantine/drop={drop_id}")
    good = typed.filter(F.col("reason").isNull()).select("line_id", "file_name", "split", "features", "targets")
    earlier = [d for d in sinks.list_dirs(spark, rows) if d != f"drop={drop_id}"]
    if earlier:
        index = KeyIndex(spark, f"{table_path}/_line_ids", "line_id", "line_id BIGINT")
        for drop in sorted(set(earlier) - set(sinks.list_dirs(spark, f"{table_path}/_indexed"))):
            index.append(spark.read.schema("line_id long").parquet(f"{rows}/{drop}").select("line_id"))
            sinks.commit(spark.range(0), f"{table_path}/_indexed/{drop}")
        good = index.unseen(good)
    sinks.commit(good, f"{rows}/drop={drop_id}", partition_by=["split"])
    schema = "line_id long, file_name string, features array<double>, targets array<double>, drop string, split string"
    return spark.read.schema(schema).parquet(rows).select("line_id", "file_name", "split", "features", "targets")


def ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of features and targets from train, use and archive lines."""
    return run_ingest_lines(_lines(spark, tables_dir), work_dir(spark, "ingest_lines"), "0")


def run_prepare_features_from_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Text lines to labelled vectors: headers dropped, lines parsed, bad lines
    quarantined, rows prepared and published per split under ``out_dir``.

    The lines are parsed once: valid readings and quarantined lines are
    written as tables first, and the preparation's several passes read the
    typed readings rather than the text."""
    spark = lines.sparkSession
    typed = src.typed_lines(lines, ("train", "use"), finite=True)
    sinks.commit(typed.select("line_id", "split", "features", "targets", "reason"), f"{out_dir}/typed")
    typed = spark.read.parquet(f"{out_dir}/typed")
    problems = typed.filter(F.col("reason").isNotNull()).select("line_id", "split", "reason")
    sinks.commit(problems, f"{out_dir}/quarantine")
    readings = typed.filter(F.col("reason").isNull()).select("line_id", "split", "features", "targets")
    prepared = feat.prepare_features(readings, id_col="line_id")
    for split in ("train", "use"):
        sinks.commit(prepared.filter(F.col("split") == split), f"{out_dir}/{split}")
    return spark.read.parquet(f"{out_dir}/train").unionByName(spark.read.parquet(f"{out_dir}/use"))


def prepare_features_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full text-to-labelled-vectors job over landed train and use CSV lines."""
    out = work_dir(spark, "prepare_features_from_lines")
    return run_prepare_features_from_lines(_lines(spark, tables_dir), out)


@dataclass
class Delimited:
    """Lines of delimited files as ``scan_lines`` reads them, and how they are written."""

    lines: DataFrame
    separator: str = ","
    header: bool = True


def prepare_features_from_files(train: Delimited, use: Delimited, out_dir: str, n_targets: int = 1) -> DataFrame:
    """Labelled unit-length vectors from a user's own files, traceable to file and line.

    The first train line that parses, by file and line, sets the number of cells.  The
    last ``n_targets`` cells are targets, and the others are features, which must be
    finite.  With a header, every line equal to its file's first line is dropped.
    Other lines go to ``out_dir/quarantine`` with the reason; train and use rows are
    written to folders of their own.  Returns (file_name, line_no, split, label,
    features)."""
    spark = train.lines.sparkSession
    parsed = None
    for split, files in (("train", train), ("use", use)):
        lines = files.lines.select("file_name", "line_no", "line")
        data = src.without_headers(lines) if files.header else lines
        part = data.select(F.struct("file_name", "line_no").alias("place"), F.lit(split).alias("split"), parse_line("line", files.separator).alias("cells"))
        parsed = part if parsed is None else parsed.unionByName(part)
    sinks.commit(parsed, f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    first = parsed.filter("split = 'train' AND cells IS NOT NULL").orderBy("place").select(F.size("cells")).first()
    if first is None or first[0] <= n_targets:
        raise ValueError("no train line has features and targets")
    width = first[0] - n_targets
    cells = F.col("cells")
    features = F.slice(cells, 1, width)
    reason = (
        F.when(cells.isNull(), F.lit("not_a_number"))
        .when(F.size(cells) != first[0], F.lit("cell_count"))
        .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == INF)), F.lit("not_finite"))
    )
    judged = parsed.select("place", "split", features.alias("features"), F.slice(cells, width + 1, n_targets).alias("targets"), reason.alias("reason"))
    sinks.commit(judged.filter("reason IS NOT NULL").select("place.*", "split", "reason"), f"{out_dir}/quarantine")
    prepared = feat.prepare_features(judged.filter("reason IS NULL"), id_col="place", width=width)
    for split in ("train", "use"):
        sinks.commit(prepared.filter(F.col("split") == split).select("place.*", "split", "label", "features"), f"{out_dir}/{split}")
    return spark.read.parquet(f"{out_dir}/train").unionByName(spark.read.parquet(f"{out_dir}/use"))


def station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stations of landed profile files in two groups by the shape of their mean
    profile, each element scaled by its largest absolute value."""
    usable = src.parse_keyed_vectors(_lines(spark, tables_dir)).filter(validity.feature_problem("values", src.N_FEATURES).isNull())
    means = F.array(*[F.avg(F.col("values")[j]) for j in range(src.N_FEATURES)])
    out = work_dir(spark, "station_groups")
    sinks.commit(usable.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"), means.alias("features")), f"{out}/profiles")
    profiles = spark.read.parquet(f"{out}/profiles").withColumn("split", F.lit("all"))
    if len(profiles.take(2)) < 2:
        return profiles.select("name", "n_lines", F.lit(0).alias("cluster"))
    scaled = feat.max_abs_scale(profiles, src.N_FEATURES)
    centres = cluster.kmeans_fit(scaled.select("name", F.col("scaled").alias("s")), 2, "name")
    return cluster.kmeans_assign(scaled, centres, "scaled").select("name", "n_lines", F.col("cluster").cast("int").alias("cluster"))
