"""Predicting a photo's country from its tags with Spark MLlib.

Geocoded lenient lines with at least one non-empty tag are the labelled
examples.  Tags are hashed into a fixed-size term-count vector and a
multinomial naive Bayes model is trained; its size is fixed by the number
of countries times the hash width, not by the data.  Lines with
``line_id % 10 == 0`` are held out for evaluation and never trained on.
The model then predicts the country of tagged lines that could not be
geocoded (no, empty or non-numeric coordinates, or in no box).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import split_tags
from geotally.plans.pairs import all_lines_geocoded, boxes, parsed_lines
from geotally.session import cut_lineage, fresh_path

log = logging.getLogger(__name__)

HASH_FEATURES = 1 << 15
HOLDOUT_MODULUS = 10
# Additive smoothing of the tag likelihoods.  Most tags are rare, so a small
# value lets a tag seen in one country count as strong evidence for it.
SMOOTHING = 0.01


def tag_examples(parsed: DataFrame, box_table: DataFrame) -> DataFrame:
    """Lines with m >= 9 and a non-empty tag: ``line_id``, ``words`` (tags), ``country`` (or null)."""
    lines = all_lines_geocoded(parsed.where(F.col("n_fields") >= 9), box_table)
    words = F.filter(split_tags(F.col("tags")), lambda t: t != "")
    return lines.select("line_id", words.alias("words"), "country").where(F.size("words") > 0)


def train_country_model(training: DataFrame, smoothing: float = SMOOTHING) -> PipelineModel:
    """Fit label indexing, tag hashing and naive Bayes on ``(words, country)`` rows."""
    indexer = StringIndexer(inputCol="country", outputCol="label", handleInvalid="skip")
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, hashing, bayes]).fit(training)


def predict_countries(model: PipelineModel, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id``, ``country_pred``, ``confidence`` (the top class probability) and the ``keep`` columns per line."""
    labels = model.stages[0].labels
    # Unlabelled lines skip the label indexer: only hashing and the classifier score them.
    scored = PipelineModel(model.stages[1:]).transform(lines)
    to_code = IndexToString(inputCol="prediction", outputCol="country_pred", labels=labels)
    return to_code.transform(scored).select(
        "line_id",
        "country_pred",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        *keep,
    )


def holdout_report(model: PipelineModel, holdout: DataFrame, training: DataFrame) -> dict:
    """Holdout accuracy, and the accuracy of always answering the most frequent training country."""
    predicted = predict_countries(model, holdout, keep=("country",))
    accuracy = predicted.agg(
        F.avg((F.col("country_pred") == F.col("country")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("holdout_lines"),
    ).first()
    per_country = (
        training.groupBy("country")
        .agg(F.count(F.lit(1)).alias("train_n"))
        .join(holdout.groupBy("country").agg(F.count(F.lit(1)).alias("hold_n")), "country", "full_outer")
        .fillna(0, ["train_n", "hold_n"])
    )
    most_trained = F.struct((-F.col("train_n")).alias("neg"), F.col("country").alias("country"))
    baseline = per_country.agg(
        F.min_by("country", most_trained).alias("majority_country"),
        (F.min_by("hold_n", most_trained) / F.sum("hold_n")).alias("baseline_accuracy"),
    ).first()
    return {
        "accuracy": accuracy["accuracy"],
        "holdout_lines": accuracy["holdout_lines"],
        "majority_country": baseline["majority_country"],
        "baseline_accuracy": baseline["baseline_accuracy"],
    }


REPORT_SCHEMA = "accuracy DOUBLE, holdout_lines BIGINT, majority_country STRING, baseline_accuracy DOUBLE"


def country_from_tags_model(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on geocoded tagged lines, report holdout accuracy, save the model, predict the rest."""
    # Saved once: fitting, evaluation and prediction all read the examples.
    examples = cut_lineage(tag_examples(parsed_lines(spark, tables_dir), boxes(spark, tables_dir)))
    labelled = examples.where(F.col("country").isNotNull())
    held = (F.col("line_id") % HOLDOUT_MODULUS) == 0
    training, holdout = labelled.where(~held), labelled.where(held)
    model = train_country_model(training)
    path = model_path or fresh_path(spark, "country_from_tags_model")
    model.write().save(path)
    row = holdout_report(model, holdout, training)
    fields = ("accuracy", "holdout_lines", "majority_country", "baseline_accuracy")
    report = spark.createDataFrame([tuple(row[f] for f in fields)], REPORT_SCHEMA)
    report.write.parquet(f"{path}/holdout_report")
    log.info(
        "holdout accuracy %.3f on %d lines; always %s scores %.3f",
        row["accuracy"] or 0.0,
        row["holdout_lines"],
        row["majority_country"],
        row["baseline_accuracy"] or 0.0,
    )
    unlocated = examples.where(F.col("country").isNull()).select("line_id", "words")
    return predict_countries(model, unlocated)
