"""Jobs over the score log ``digit_scores``: class probabilities logged by
deployed models.  Rescoring replaces earlier scores: only the latest score of
each (image_id, model_tag), by scored_at and then score_id, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, rows
from ..session import table


def usable_latest(scores: DataFrame) -> DataFrame:
    return metrics.usable_scores(metrics.latest_scores(scores))


def score_log_summary(usable: DataFrame) -> DataFrame:
    """Per model: n, accuracy, macro precision, recall, F1 and log loss."""
    summary = metrics.summary_metrics(metrics.confusion_matrix(usable, ["model_tag"]), ["model_tag"])
    loss = metrics.log_loss(usable, ["model_tag"]).select("model_tag", F.col("loss").alias("log_loss"))
    return summary.join(loss, "model_tag")


def score_log_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare deployed models from their latest logged probabilities."""
    return score_log_summary(usable_latest(table(spark, tables_dir, "digit_scores")))


def score_log_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per model from the latest score of each image."""
    usable = usable_latest(table(spark, tables_dir, "digit_scores"))
    return metrics.confusion_matrix(usable, ["model_tag"])


def compare_models_on_shared_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images that both models have scored, by whether each was right: one row per
    label, and one with a null label for all of them.  Only latest scores count, and
    only where both are usable and agree on the label."""
    scores = table(spark, tables_dir, "digit_scores").filter(F.col("model_tag").isin("baseline", "candidate"))
    usable = usable_latest(scores)
    right = F.col("prediction") == F.col("label")
    images = usable.groupBy("image_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other"),
        F.max(F.when(F.col("model_tag") == "baseline", right)).alias("base"),
        F.max(F.when(F.col("model_tag") == "candidate", right)).alias("cand"),
    ).filter("label = other AND base IS NOT NULL AND cand IS NOT NULL")
    counts = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.expr("base AND cand")).alias("both_right"),
        F.count_if(F.expr("base AND NOT cand")).alias("only_baseline_right"),
        F.count_if(F.expr("cand AND NOT base")).alias("only_candidate_right"),
        F.count_if(F.expr("NOT base AND NOT cand")).alias("both_wrong"),
    ]
    by_label = images.groupBy("label").agg(*counts)
    return by_label.unionByName(images.agg(*counts).withColumn("label", F.lit(None).cast("int")))


def confidence_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every confidence that a model has shown, how many images it would read on its
    own if it needed that much, and how many of them wrongly."""
    usable = usable_latest(table(spark, tables_dir, "digit_scores"))
    wrong = F.count_if(F.col("prediction") != F.col("label"))
    steps = usable.groupBy("model_tag", (-F.array_max("probs")).alias("below")).agg(F.count(F.lit(1)).alias("n"), wrong.alias("n_wrong"))
    totals = rows.running_totals(steps, "model_tag", "below", ["n", "n_wrong"])
    return totals.select("model_tag", (-F.col("below")).alias("cutoff"), "n", "n_wrong")


def review_digit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images without a label, or with one that both models contradict, and the class that
    both suggest."""
    scores = table(spark, tables_dir, "digit_scores").filter(F.col("model_tag").isin("baseline", "candidate"))
    # The label logged with a score doesn't matter here.
    usable = metrics.usable_scores(metrics.latest_scores(scores).withColumn("label", F.lit(0)))
    agreed = usable.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("models"), F.min("prediction").alias("suggested"), F.max("prediction").alias("other"),
        F.min(F.array_max("probs")).alias("certainty"),
    ).filter("models = 2 AND suggested = other")
    images = table(spark, tables_dir, "digit_images").select("image_id", "split", "label")
    return images.join(agreed, "image_id").filter("label IS NULL OR label <> suggested").select("image_id", "split", "label", "suggested", "certainty")
