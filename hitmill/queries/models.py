"""Queries that fit models on a dataset. Evaluation metrics on held-out data are logged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hitmill.models import anomalies, forecast, next_page, robots, routes, segments
from hitmill.sources.dataset import read_records, read_table
from hitmill.workspace import make_scratch_path


def robot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a robot classifier on the labelled hosts, save the model, and score every host."""
    labels = read_table(spark, data_dir, "host_labels")
    model_path = make_scratch_path(spark, "robot-model")
    return robots.train_robot_classifier(
        read_records(spark, data_dir), labels, model_path
    ).scores


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each host to one of five behavioural clusters."""
    return segments.host_behaviour_clusters(read_records(spark, data_dir))


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Return forecast and actual hourly request counts for the two weeks starting at `cutoff`."""
    return forecast.hourly_traffic_forecast(read_records(spark, data_dir), cutoff).hours


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict each page's three most likely next pages from transitions before `cutoff`."""
    return next_page.predict_next_pages(
        read_records(spark, data_dir), cutoff
    ).predictions


def unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per host and day to detect scans, scraping and brute-force logins."""
    return anomalies.score_host_days(read_records(spark, data_dir))


def path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by path template, replacing identifiers and slugs with placeholders."""
    return routes.infer_path_templates(read_records(spark, data_dir))
