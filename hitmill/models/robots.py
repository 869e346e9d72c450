"""Behavioural robot detection using a random forest trained on labelled hosts.

Crawlers, scanners and uptime monitors each differ from human traffic in their own way, so trees
fit better than a single linear decision boundary.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.models.behaviour import count_behaviour
from hitmill.workspace import materialize

log = logging.getLogger(__name__)

_MAGNITUDE_FEATURES = ("requests", "active_minutes", "peak_per_minute", "assets")
_RATIO_FEATURES = (
    "distinct_paths",
    "active_minutes",
    "page_views",
    "assets",
    "robots_txt",
    "head_requests",
    "with_login",
    "not_modified",
    "unauthorized",
    "not_found",
)


@dataclass(frozen=True)
class RobotTrainingResult:
    """Per-host scores and the held-out ROC AUC (None unless both classes were held out)."""

    scores: DataFrame
    held_out_auc: float | None


def train_robot_classifier(
    records: DataFrame,
    labels: DataFrame,
    model_path: str,
    num_trees: int = 40,
    seed: int = 0,
    num_partitions: int = 8,
) -> RobotTrainingResult:
    """Train a model on the labels that are not `held_out`, save it, and score every host.

    `labels` has `host`, `is_robot` and `held_out`. `model_path` must not exist. Training runs in
    `num_partitions` tasks; use one for every few hundred thousand labels.
    """
    hosts = materialize(count_behaviour(records, "host"))
    labelled = hosts.join(labels, "host").withColumn(
        "label", F.col("is_robot").cast("double")
    )
    class_counts = {
        (row.held_out, row.is_robot): row["count"]
        for row in labelled.groupBy("held_out", "is_robot").count().collect()
    }
    training_count = class_counts.get((False, False), 0) + class_counts.get(
        (False, True), 0
    )
    if not training_count:
        log.warning(
            "no training host has any record, so no model is saved and all scores are 0.5"
        )
        default_scores = hosts.select(
            "host", "requests", F.lit(0.5).alias("robot_score")
        )
        return RobotTrainingResult(default_scores, held_out_auc=None)

    # The forest samples rows by position, so fix the partitioning and order for reproducibility.
    training = (
        labelled.filter(~F.col("held_out"))
        .repartition(num_partitions, "host")
        .sortWithinPartitions("host")
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=6, minInstancesPerNode=2, seed=seed
    )
    forest.fit(_with_features(training)).save(model_path)
    # Reload: a newly fitted model references the session, which may fail to serialize to executors.
    model = RandomForestClassificationModel.load(model_path)

    auc = None
    if (True, False) in class_counts and (True, True) in class_counts:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score")
        auc = evaluator.evaluate(_with_score(labelled.filter("held_out"), model))
    log.info(
        "fitted to %d hosts; held-out area under the ROC curve: %s", training_count, auc
    )
    return RobotTrainingResult(
        _with_score(hosts, model).select("host", "requests", "robot_score"), auc
    )


def score_hosts(records: DataFrame, model_path: str) -> DataFrame:
    """Score the hosts in new logs with a saved model, from 0 (human) to 1 (robot)."""
    model = RandomForestClassificationModel.load(model_path)
    scored = _with_score(count_behaviour(records, "host"), model)
    return scored.select("host", "requests", "robot_score")


def _with_features(hosts: DataFrame) -> DataFrame:
    log_counts = [F.log1p(name) for name in _MAGNITUDE_FEATURES]
    ratios = [F.col(name) / F.col("requests") for name in _RATIO_FEATURES]
    return hosts.withColumn("features", array_to_vector(F.array(*log_counts, *ratios)))


def _with_score(hosts: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    human_probability = vector_to_array(F.col("probability"))[0]
    return model.transform(_with_features(hosts)).withColumn(
        "robot_score", 1 - human_probability
    )
