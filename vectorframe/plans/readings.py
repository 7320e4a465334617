"""Jobs over the daily readings table ``load_days``.

``load_days`` holds one reading per row: ``day_id`` (unique), ``split``
('train' or 'use'), ``meter_id``, ``features`` (normally 11 numbers) and
``targets`` (normally one demand share in [0, 1]).  Only valid readings (11
finite features) enter statistics and preparation; repeated readings count
each time they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import magnitude, vector_append, vector_text
from ..operators import cluster, labels, linear, stats, validity
from ..operators import features as feat
from ..session import table, work_dir
from ..sources import sinks

WIDTH = validity.READING_WIDTH


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "load_days")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validity.valid_readings(_readings(spark, tables_dir))


def validate_load_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that preparation cannot use, with the first rule each breaks."""
    return validity.validate_load_days(_readings(spark, tables_dir))


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null vectors and smallest and largest widths per split."""
    return stats.matrix_shape(_readings(spark, tables_dir))


def column_max_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest absolute value of each feature column per split."""
    return stats.column_max_abs(_valid(spark, tables_dir).select("split", "features"))


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, variance, min, max, non-zeros, L1 and L2 norms per column and split."""
    return stats.column_stats(_valid(spark, tables_dir).select("split", "features"))


def column_stats_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_stats per meter and split; the hot meter is combined map-side."""
    valid = _valid(spark, tables_dir).select("meter_id", "split", "features")
    return stats.column_stats(valid, by=["meter_id", "split"])


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each feature column per split."""
    return stats.approx_column_quantiles(_valid(spark, tables_dir).select("split", "features"))


def vector_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean length of every non-null feature vector, whatever its width."""
    r = _readings(spark, tables_dir).filter(F.col("features").isNotNull())
    return r.select("day_id", magnitude("features").alias("magnitude"))


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feature vectors scaled to unit length."""
    return feat.l2_normalize_rows(_valid(spark, tables_dir)).select("day_id", "unit")


def max_abs_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors scaled into [-1, 1] by their own split's column maxima."""
    return feat.max_abs_scale(_valid(spark, tables_dir)).select("day_id", "split", "scaled")


def relative_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each valid vector relative to the longest over both splits."""
    return feat.relative_magnitude(_valid(spark, tables_dir)).select("day_id", "m", "r")


def sphere_embed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors on the unit sphere with their relative length as a 12th cell."""
    return feat.sphere_embed(_valid(spark, tables_dir)).select("day_id", "embedded")


def _scaled_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir)
    maxima = feat.collect_maxima(valid, WIDTH)
    if "train" not in maxima:
        raise ValueError("no valid train reading")
    return feat.scale_columns(valid.filter(F.col("split") == "train"), maxima)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two centres of the scaled train readings from the two smallest day_ids."""
    centres = cluster.kmeans_fit(_scaled_train(spark, tables_dir), 2, "day_id", "s")
    return cluster.centres_frame(spark, centres)


def kmeans_fit_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two centres from Spark ML's seeded k-means|| start, numbered lexicographically."""
    centres = cluster.kmeans_fit_parallel(_scaled_train(spark, tables_dir), 2, "s")
    return cluster.centres_frame(spark, centres)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest fitted centre of every scaled valid reading of both splits."""
    assigned, _ = feat.scaled_with_clusters(_readings(spark, tables_dir))
    return assigned.select("day_id", "split", "cluster")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared distances of the scaled train readings to their nearest centre."""
    points = _scaled_train(spark, tables_dir)
    centres = cluster.kmeans_fit(points, 2, "day_id", "s")
    return cluster.kmeans_cost(points, centres, "s")


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and rounds of fits with k = 2..8, all fitted in lock step."""
    return cluster.kmeans_cost_by_k(_scaled_train(spark, tables_dir), range(2, 9), "day_id", "s")


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per (cluster, split); each cluster's members are written to
    their own folder (``cluster=<i>``) under a fresh output folder."""
    assigned, _ = feat.scaled_with_clusters(_readings(spark, tables_dir))
    out = work_dir(spark, "cluster_members")
    members = assigned.select("cluster", "day_id", "split", "features", "targets")
    sinks.commit(members, f"{out}/members", partition_by=["cluster"])
    written = spark.read.parquet(f"{out}/members")
    return written.groupBy("cluster", "split").agg(F.count(F.lit(1)).alias("n"))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean scaled vector and share of positive days per (cluster, split)."""
    assigned, _ = feat.scaled_with_clusters(_readings(spark, tables_dir))
    return cluster.cluster_profile(assigned, WIDTH, "s")


def target_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and unlabelled readings per split (0.5 threshold)."""
    return labels.target_class_counts(_readings(spark, tables_dir))


def positive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train readings of the positive class: first target at least 0.5 (not NaN)."""
    train = _readings(spark, tables_dir).filter(F.col("split") == "train")
    return labels.positive_rows(train).select("day_id")


def negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train readings of the negative class: first target below 0.5."""
    train = _readings(spark, tables_dir).filter(F.col("split") == "train")
    return labels.negative_rows(train).select("day_id")


def labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw features with their first target as label, every row."""
    return labels.labeled_points(_readings(spark, tables_dir))


def run_prepare_features(readings: DataFrame, out_dir: str, fit_on: str = "each",
                         id_col: str = "day_id", model: feat.PreparedModel | None = None) -> DataFrame:
    """Prepare features and publish them under ``out_dir``: the train and use
    rows as the two folders ``prepared/split=train`` and ``prepared/split=use``,
    and the invalid rows with their reason as ``quarantine``, each atomically.  Rerunning into the same ``out_dir`` keeps
    what an earlier run already published and writes the rest, so a stopped
    run never leaves partial or doubled output.  ``model`` has the statistics if they
    are fitted already.  Returns the published rows."""
    spark = readings.sparkSession
    quarantine = validity.reading_problems(readings, id_col)
    sinks.commit(quarantine, f"{out_dir}/quarantine")
    prepared = feat.prepare_features(readings, id_col=id_col, fit_on=fit_on, model=model)
    # One pass writes both outputs: prepared/split=train and prepared/split=use.
    sinks.commit(prepared, f"{out_dir}/prepared", partition_by=["split"])
    return spark.read.parquet(f"{out_dir}/prepared").select(id_col, "split", "label", "features")


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and use readings as labelled unit-length vectors of 13 cells."""
    return run_prepare_features(_readings(spark, tables_dir), work_dir(spark, "prepare_features"))


def prepare_features_fit_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As prepare_features, with every statistic taken from the train rows."""
    out = work_dir(spark, "prepare_features_fit_on_train")
    return run_prepare_features(_readings(spark, tables_dir), out, fit_on="train")


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Each reading once, at its first delivery: of the rows with the same meter, day,
    features and targets, the one loaded first, then the one with the smallest day_id.
    Copies are combined inside each task before anything is shuffled."""
    first = F.min(F.struct("loaded_at", "day_id", "split")).alias("first")
    once = readings.groupBy("meter_id", "day", "features", "targets").agg(first)
    return once.select("first.day_id", "first.split", "meter_id", "day", "features", "targets", "first.loaded_at")


def prepare_features_first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """prepare_features with every reading counted once.  Beside the two sets, the
    output folder holds ``shift``: column maxima and centres over all deliveries and
    over first ones."""
    out = work_dir(spark, "prepare_features_first_delivery")
    sinks.commit(first_deliveries(_readings(spark, tables_dir)), f"{out}/first")
    once = spark.read.parquet(f"{out}/first")
    shift = []
    for counted, rows in (("all", _readings(spark, tables_dir)), ("first", once)):
        model = feat.fit_preparation(validity.valid_readings(rows))
        shift += [(counted, f"maxima of {split}", m) for split, m in sorted(model.maxima.items())]
        shift += [(counted, f"centre {i}", [float(x) for x in c]) for i, c in enumerate(model.centres)]
    sinks.commit(spark.createDataFrame(shift, "deliveries string, statistic string, numbers array<double>"), f"{out}/shift")
    # The statistics fitted last are those of the first deliveries.
    return run_prepare_features(once, f"{out}/prepared", model=model)


def forecast_day_demand(spark: SparkSession, tables_dir: str, penalty: float = 0.0001) -> DataFrame:
    """A linear forecast of demand for every use reading, fitted on the prepared train
    readings with a finite label.  The model and its error over use readings with a
    finite label are written beside the forecasts."""
    out = work_dir(spark, "forecast_day_demand")
    sinks.commit(_prepared(spark, tables_dir), f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    finite = F.col("label").isNotNull() & ~F.isnan("label") & (F.abs("label") != float("inf"))
    b, w = linear.ridge(prepared.filter((F.col("split") == "train") & finite), WIDTH + 2, penalty)
    sinks.commit(spark.createDataFrame([(b, w)], "intercept double, coefficients array<double>"), f"{out}/model")
    terms = [F.col("features")[i] * F.lit(x) for i, x in enumerate(w)]
    use = prepared.filter(F.col("split") == "use").select("day_id", "label", (F.lit(b) + sum(terms[1:], terms[0])).alias("prediction"))
    sinks.commit(use, f"{out}/forecast")
    use = spark.read.parquet(f"{out}/forecast")
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), F.lit(2)))).alias("rmse")
    sinks.commit(use.filter(finite).agg(error, F.count(F.lit(1)).alias("n")), f"{out}/error")
    return use


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.prepare_features(_readings(spark, tables_dir))


def class_flag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared train vectors with a 1.0/0.0 class flag appended."""
    train = _prepared(spark, tables_dir).filter(F.col("split") == "train")
    return labels.class_flag_vectors(train)


def binarized_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared train vectors labelled 1.0 or 0.0 by the 0.5 threshold."""
    train = _prepared(spark, tables_dir).filter(F.col("split") == "train")
    return labels.binarized_points(train)


def concat_features_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared use features followed by the raw targets, for export as a test set."""
    use = feat.prepare_features(_readings(spark, tables_dir), keep=("targets",))
    return use.filter(F.col("split") == "use").select(
        "day_id", F.concat("features", F.coalesce("targets", F.array().cast("array<double>"))).alias("vector")
    )


def write_labeled_points(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Persist prepared rows with one folder per split, failing if the target exists."""
    target = target or f"{work_dir(spark, 'write_labeled_points')}/points"
    prepared = _prepared(spark, tables_dir)
    sinks.commit(prepared, target, partition_by=["split"], if_exists="fail")
    back = spark.read.parquet(target)
    return back.select("day_id", "split", "label", "features")


def vector_text_sets(prepared: DataFrame) -> DataFrame:
    """(set_name, line): 'class1' and 'class2' train vectors with their flag, 'use' vectors."""
    train = prepared.filter(F.col("split") == "train")
    flag = labels.class_flag("label")
    classes = train.filter(flag.isNotNull()).select(
        F.when(flag == 1.0, F.lit("class1")).otherwise(F.lit("class2")).alias("set_name"),
        vector_text(vector_append("features", flag)).alias("line"),
    )
    use = prepared.filter(F.col("split") == "use").select(
        F.lit("use").alias("set_name"), vector_text("features").alias("line")
    )
    return classes.unionByName(use)


def write_vector_text(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write each set as a text folder of ``[a,b,c]`` lines; return the lines written."""
    out = work_dir(spark, "write_vector_text")
    sets = vector_text_sets(_prepared(spark, tables_dir))
    for name in ("class1", "class2", "use"):
        lines = sets.filter(F.col("set_name") == name).select("line")
        sinks.commit(lines, f"{out}/{name}", fmt="text", single_file=single_file)
    return spark.read.text(f"{out}/{{class1,class2,use}}").select(
        F.regexp_extract(F.input_file_name(), r"/(class1|class2|use)/[^/]*$", 1).alias("set_name"),
        F.col("value").alias("line"),
    )


def write_labeled_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``(label,[a,b,c])`` lines per split; return (day_id, split, line)."""
    out = work_dir(spark, "write_labeled_text")
    prepared = _prepared(spark, tables_dir).filter(F.col("label").isNotNull())
    rows = prepared.select("day_id", "split", sinks.labeled_text("label", "features").alias("line"))
    sinks.commit(rows, f"{out}/rows")
    for split in ("train", "use"):
        lines = spark.read.parquet(f"{out}/rows").filter(F.col("split") == split).select("line")
        sinks.commit(lines, f"{out}/text/{split}", fmt="text")
    return spark.read.parquet(f"{out}/rows")


def train_day_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (16,),
                         workers: int = 64, max_examples: int = 10_240) -> DataFrame:
    """Prepare the readings, train a perceptron telling high-demand days (first
    target at least 0.5) from low ones on the train rows, and classify the use
    rows.  Returns (day_id, actual, prediction) for use rows with a class.

    At most ``max_examples`` train rows are used to fit, chosen by a hash of their
    id, so neither the model's settings nor the number of Spark jobs follow the
    table; every use row is classified.  Every other setting is the digit
    classifier's."""
    from ..operators import neural, training

    out = work_dir(spark, "train_day_classifier")
    sinks.commit(_prepared(spark, tables_dir), f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    flag = labels.class_flag("label")
    defined = prepared.filter(flag.isNotNull()).withColumn("actual", flag.cast("int"))
    train = defined.filter(F.col("split") == "train").select(
        "day_id",
        F.col("features").alias("x"),
        F.array((1 - F.col("actual")).cast("double"), F.col("actual").cast("double")).alias("y"),
    )
    settings = training.TrainSettings(layers=(WIDTH + 2, *hidden, 2), workers=workers, max_examples=max_examples)
    model = training.fit(train, settings, f"{out}/fit", id_col="day_id")
    use = defined.filter(F.col("split") == "use")
    scored = neural.predict(use, model, id_col="day_id", inputs="features", scale=1.0, keep=["actual"])
    return scored.select("day_id", "actual", "prediction")


def reading_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered again: rows with the same meter, day, features and
    targets as an earlier delivery.  One row per repeated delivery with the id
    of the first one (earliest loaded_at, then smallest day_id) and the number
    of deliveries.

    Each group of deliveries is first reduced to its first id and its count by
    a partially aggregated ``groupBy``, so even a group holding a large share
    of all rows is combined map-side; the repeated deliveries are then found
    by a null-safe join back to the readings, where adaptive execution splits
    a hot group across tasks."""
    r = _readings(spark, tables_dir)
    key = ["meter_id", "day", "features", "targets"]
    first = F.min_by(F.col("day_id"), F.struct("loaded_at", "day_id"))
    groups = r.groupBy(*key).agg(first.alias("first_day_id"), F.count(F.lit(1)).alias("deliveries")).filter(
        F.col("deliveries") > 1
    )
    g = groups.select(*[F.col(k).alias(f"g_{k}") for k in key], "first_day_id", "deliveries")
    cond = [r[k].eqNullSafe(g[f"g_{k}"]) for k in key]
    joined = r.join(g, cond)
    return joined.filter(F.col("day_id") != F.col("first_day_id")).select(
        "day_id", "meter_id", "day", "first_day_id", "deliveries"
    )


# Lateness classes of a reading's arrival, in days after its day (lower bounds).
LATENESS_CLASSES = [(0, "same or next day"), (2, "2-29 days"), (30, "30-99 days"), (100, "100-199 days"),
                    (200, "200 days or more")]


def late_reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per split by how many days after their day they arrived, with
    the largest delay seen; the basis for choosing a watermark for the
    streaming jobs.  One partially aggregated pass."""
    r = _readings(spark, tables_dir)
    days = F.datediff(F.to_date("loaded_at"), F.col("day"))
    label = None
    for lower, name in reversed(LATENESS_CLASSES):
        label = F.when(days >= lower, F.lit(name)) if label is None else label.when(days >= lower, F.lit(name))
    label = label.otherwise(F.lit("before its day"))
    return r.groupBy("split", label.alias("lateness")).agg(
        F.count(F.lit(1)).alias("n"), F.max(days).cast("int").alias("max_days")
    )


# The measured columns of a reading: two seasonal curves, temperature, humidity and
# sunlight.  The others are calendar codes.
MEASURED = [0, 1, 8, 9, 10]


def meter_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, the distance between the means of its measured columns over January
    to July in the use set and in the train set, and the readings behind each mean.

    Columns are divided by their largest absolute value, so that each counts alike, and
    both sets cover the same months, so that seasons don't count as drift.  The means
    are partial aggregates per (meter, split), so a hot meter is combined map-side."""
    valid = _valid(spark, tables_dir).filter(F.month("day") <= 7)
    most = stats.column_max_abs(valid.select(F.lit("both").alias("split"), "features")).collect()
    scale = {r["pos"]: r["max_abs"] or 1.0 for r in most}
    v = F.col("features")
    means = valid.groupBy("meter_id", "split").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(v[j]) / scale[j] for j in MEASURED if j in scale]).alias("mean")
    )
    train = means.filter(F.col("split") == "train").select(
        "meter_id", F.col("n").alias("n_train"), F.col("mean").alias("train_mean"))
    use = means.filter(F.col("split") == "use").select("meter_id", F.col("n").alias("n_use"), F.col("mean").alias("use_mean"))
    paired = train.join(use, "meter_id")
    diff = F.aggregate(
        F.zip_with("use_mean", "train_mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return paired.select("meter_id", "n_train", "n_use", F.sqrt(diff).alias("distance"))


def last_known_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, the demand its meter was last known to have when the day began,
    and how many days old that was.

    A demand is known from the day after both its own day and its arrival.  Each meter has
    one row a day in the running maximum, however many readings it holds."""
    days = table(spark, tables_dir, "load_days").select("day_id", "meter_id", "day", "loaded_at", F.get("targets", F.lit(0)).alias("demand"))
    usable = days.filter(F.col("demand").isNotNull() & ~F.isnan("demand") & (F.abs("demand") != float("inf")))
    known = usable.select("meter_id", F.date_add(F.greatest("day", F.to_date("loaded_at")), 1).alias("at"), F.struct("day", "loaded_at", "day_id", "demand").alias("last"))
    asked = days.select("meter_id", F.col("day").alias("at")).distinct()
    steps = known.unionByName(asked, allowMissingColumns=True).groupBy("meter_id", "at").agg(F.max("last").alias("last"))
    upto = Window.partitionBy("meter_id").orderBy("at")
    state = steps.select("meter_id", F.col("at").alias("day"), F.max("last").over(upto).alias("last"))
    return days.select("day_id", "meter_id", "day").join(state, ["meter_id", "day"]).select(
        "day_id", F.col("last.demand").alias("known_demand"), F.datediff("day", "last.day").alias("age_days"))
