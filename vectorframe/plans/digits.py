"""Jobs over the digit images (``digit_images``) and a given network (``mlp_layers``).

An image is valid when it has 784 pixel values from 0 to 255; only valid
images are scored, and only valid labelled ones are used for training and
evaluation.  Copies of an image (same pixels under a new id) count each time.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, neural, stats, training, tuning, validity
from ..operators import features as feat
from ..session import table, work_dir
from ..sources import sinks


# The digit classifier's data-parallel training: on all examples, by eight workers or more.
DIGIT_TRAINING = training.TrainSettings(workers=8)


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "digit_images")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validity.valid_images(_images(spark, tables_dir))


def _layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "mlp_layers")


def validate_digit_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images the classifier cannot take, with the first rule each breaks."""
    return validity.validate_digit_images(_images(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and valid images per (split, label); unlabelled images form their own group."""
    images = _images(spark, tables_dir)
    return images.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(validity.pixel_problem("pixels").isNull()).alias("n_valid"),
    )


def pixel_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled images as pixels in [0, 1] and a one-hot class vector."""
    return neural.pixel_examples(_valid(spark, tables_dir))


def pixel_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pixel position statistics of valid train images, pixels scaled to [0, 1]."""
    train = _valid(spark, tables_dir).filter(F.col("split") == "train")
    return stats.pixel_column_stats(train)


def prepare_digit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading preparation applied to images: 786 cells per image, the
    'test' split playing the part of the use set."""
    images = _images(spark, tables_dir)
    rows = images.select(
        "image_id",
        F.when(F.col("split") == "test", F.lit("use")).otherwise(F.col("split")).alias("split"),
        F.when(validity.pixel_problem("pixels").isNull(), F.col("pixels").cast("array<double>")).alias("features"),
        F.array(F.col("label").cast("double")).alias("targets"),
    ).filter(F.col("split").isin("train", "use"))
    prepared = feat.prepare_features(rows, id_col="image_id", width=validity.IMAGE_PIXELS)
    return prepared.select(
        "image_id",
        F.when(F.col("split") == "use", F.lit("test")).otherwise(F.col("split")).alias("split"),
        "label",
        "features",
    )


def scored(spark: SparkSession, tables_dir: str, layers: DataFrame | None = None,
           split: str | None = None) -> DataFrame:
    """Valid images with probabilities and prediction; with ``split``, only the
    labelled images of that split are scored."""
    valid = _valid(spark, tables_dir)
    if split is not None:
        valid = valid.filter((F.col("split") == split) & F.col("label").isNotNull())
    return neural.predict(valid, layers if layers is not None else _layers(spark, tables_dir),
                          keep=["split", "label"])


def mlp_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and most likely class of every valid image; the
    predictions are written as a table and read back."""
    out = work_dir(spark, "mlp_predict")
    preds = scored(spark, tables_dir).select("image_id", "probs", "prediction")
    sinks.commit(preds, f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def _test_scored(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return scored(spark, tables_dir, split=split)


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log-likelihood of the true class on labelled test images."""
    return metrics.log_loss(_test_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled test images counted by (label, prediction)."""
    return metrics.confusion_matrix(_test_scored(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 for each class 0..9 on test images."""
    return metrics.class_metrics(metrics.confusion_matrix(_test_scored(spark, tables_dir)))


def evaluate(spark: SparkSession, tables_dir: str, layers: DataFrame | None, split: str,
             out_dir: str | None) -> DataFrame:
    """Summary metrics of a network on one split; with ``out_dir`` the per-row
    predictions and the confusion counts are written there too."""
    rows = scored(spark, tables_dir, layers, split)
    if out_dir is None:
        return metrics.summary_metrics(metrics.confusion_matrix(rows))
    sinks.commit(rows.select("image_id", "label", "prediction", "probs"), f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    sinks.commit(metrics.confusion_matrix(written), f"{out_dir}/confusion")
    return metrics.summary_metrics(spark.read.parquet(f"{out_dir}/confusion"))


def evaluate_digit_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, accuracy and macro precision, recall and F1 of the given network on test images."""
    return evaluate(spark, tables_dir, None, "test", work_dir(spark, "evaluate_digit_mlp"))


def evaluate_digit_mlp_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report over the train split, as a check of fit rather than of generalisation."""
    return evaluate(spark, tables_dir, None, "train", None)


def _examples(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    ex = neural.pixel_examples(_valid(spark, tables_dir))
    return ex.filter(F.col("split") == split)


def minibatches(spark: SparkSession, tables_dir: str, workers: int = 8) -> DataFrame:
    """Seeded placement of valid labelled train images into minibatches of 16 per worker."""
    placed = training.minibatches(_examples(spark, tables_dir), workers)
    return placed.select("image_id", "worker", "batch", "pos")


def mlp_training_round(spark: SparkSession, tables_dir: str, workers: int = 8) -> DataFrame:
    """One averaging round from the given network: each worker takes five
    minibatch steps from the same parameters and the results are averaged."""
    settings = training.TrainSettings(workers=workers)
    # The first round takes the first minibatches of the shuffle; no others are placed.
    settings = replace(settings, max_examples=workers * settings.batch_size * settings.averaging_frequency)
    net = neural.network_from_table(_layers(spark, tables_dir))
    vel = [(np.zeros_like(w), np.zeros_like(b)) for w, b in net]
    out = work_dir(spark, "mlp_training_round")
    placed = training.place(_examples(spark, tables_dir), settings, out)
    avg = training.averaging_round(placed, spark.sparkContext.broadcast((net, vel)), 0, settings)
    sinks.commit(avg.select("layer", "unit", "bias", "weights"), f"{out}/network")
    return spark.read.parquet(f"{out}/network")


def fit_network(spark: SparkSession, tables_dir: str, out_dir: str,
                settings: training.TrainSettings = DIGIT_TRAINING) -> DataFrame:
    """Train the digit classifier on valid labelled train images; the network is
    published at ``out_dir/model`` and a restarted fit resumes from its last round."""
    return training.fit(_examples(spark, tables_dir), settings, out_dir)


def fit_digit_mlp(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the 784-500-100-10 classifier by data-parallel parameter averaging.
    A run stopped half way goes on when it is started again with its ``out_dir``."""
    return fit_network(spark, tables_dir, out_dir or work_dir(spark, "fit_digit_mlp"))


def continue_digit_mlp(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the given network for 15 further epochs.  A run stopped half way goes on
    when it is started again with its ``out_dir``."""
    net = neural.network_from_table(_layers(spark, tables_dir))
    out = out_dir or work_dir(spark, "continue_digit_mlp")
    return training.fit(_examples(spark, tables_dir), DIGIT_TRAINING, out, start_from=net)


def tune_digit_mlp(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   batch_sizes: tuple[int, ...] = (16, 32, 64)) -> DataFrame:
    """Accuracy and log loss on held-back training images for each batch size and epoch;
    the network with the lowest loss is saved.  A stopped run goes on when it is started
    again with its ``out_dir``."""
    out = out_dir or work_dir(spark, "tune_digit_mlp")
    return tuning.tune_batch_size(_examples(spark, tables_dir), DIGIT_TRAINING, batch_sizes, out)


def digit_classifier_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the train split, then report on the held-out test split; the
    model, the predictions and the confusion counts are written.  A stopped run
    goes on when it is started again with its ``out_dir``."""
    out = out_dir or work_dir(spark, "digit_classifier_run")
    model = fit_network(spark, tables_dir, out)
    return evaluate(spark, tables_dir, model, "test", f"{out}/evaluation")


def split_digit_images(spark: SparkSession, tables_dir: str, seed: int = 12345, parts: int = 7) -> DataFrame:
    """Valid images split anew, about one in ``parts`` for testing, written to a folder per
    set.  Only an image's pixels and the seed decide, so copies stay together and images
    that come later move none of the earlier ones."""
    out = work_dir(spark, "split_digit_images")
    test = F.pmod(F.xxhash64(F.lit(seed), "pixels"), F.lit(parts)) == 0
    images = _valid(spark, tables_dir).withColumn("split", F.when(test, "test").otherwise("train"))
    for split in ("train", "test"):
        sinks.commit(images.filter(F.col("split") == split), f"{out}/{split}")
    return spark.read.parquet(f"{out}/train", f"{out}/test").select("image_id", "split")
