"""Next-page prediction for prefetching, using a Markov chain with back-off."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.measures import sum_where
from hitmill.operators.navigation import distinct_views, transitions
from hitmill.operators.reports import top_k
from hitmill.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NextPageResult:
    """Predictions and the share of test transitions they cover (None if the test set is empty)."""

    predictions: DataFrame
    coverage: float | None


def predict_next_pages(
    records: DataFrame, cutoff: datetime, n: int = 3
) -> NextPageResult:
    """Learn each page's top `n` successors from transitions before `cutoff`; test on the rest."""
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must have a time zone")
    is_training = F.col("second") < cutoff.timestamp()
    transition_counts = materialize(
        transitions(distinct_views(records))
        .groupBy("from_page", F.col("to_page").alias("next_page"))
        .agg(
            F.count_if(is_training).alias("moves"),
            F.count_if(~is_training).alias("test_moves"),
        )
    )
    predictions = materialize(
        rank_next_pages(transition_counts.filter(F.col("moves") > 0), n)
    )

    covered_count = sum_where(F.col("position").isNotNull(), "test_moves")
    evaluation = transition_counts.join(predictions, ["from_page", "next_page"], "left")
    coverage = evaluation.agg(F.try_divide(covered_count, F.sum("test_moves"))).first()[
        0
    ]
    log.info("share of test moves covered: %s", coverage)
    return NextPageResult(predictions, coverage)


def rank_next_pages(transition_counts: DataFrame, n: int) -> DataFrame:
    """Rank the successors of each `from_page` by transition count (`moves`).

    Each page gets one pseudocount, split across the site's most popular destinations. These act as
    fallbacks for pages with few observed successors, but never outrank an observed one.
    """
    inbound_counts = transition_counts.groupBy("next_page").agg(
        F.sum("moves").alias("moves")
    )
    top_pages = top_k(inbound_counts, "moves", "next_page", n + 1).collect()
    denominator = sum(page.moves for page in top_pages) + 1
    fallback_weights = F.map_from_arrays(
        F.lit([page.next_page for page in top_pages]).cast("array<string>"),
        F.lit([page.moves / denominator for page in top_pages]).cast("array<double>"),
    )

    outbound_counts = transition_counts.groupBy("from_page").agg(
        (F.sum("moves") + 1).alias("departures")
    )
    fallbacks = outbound_counts.select(
        "from_page", F.explode(fallback_weights).alias("next_page", "moves")
    )
    rank_window = Window.partitionBy("from_page").orderBy(F.desc("moves"), "next_page")
    return (
        transition_counts.select(*fallbacks.columns)
        .unionByName(fallbacks.filter(F.col("next_page") != F.col("from_page")))
        .groupBy("from_page", "next_page")
        .agg(F.max("moves").alias("moves"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .join(outbound_counts, "from_page")
        .withColumn("probability", F.col("moves") / F.col("departures"))
        .select("from_page", "position", "next_page", "probability")
    )
