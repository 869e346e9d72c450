"""Funnel analysis of sessions over an ordered list of stages.

Each time slot of a host (see `hitmill.operators.sessions`) is reduced to a small transition table
that maps each possible entry stage to an exit stage. Composing those tables gives a session's
furthest stage, so even a very long session, such as a proxy's, never needs a full record sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock
from hitmill.operators.sessions import MAX_IDLE, assign_sessions, aggregate_slot_spans


def visit_funnel(
    records: DataFrame, stages: Sequence[Column], max_idle: int = MAX_IDLE
) -> DataFrame:
    """Count the sessions and hosts that reach each stage, by UTC session start day.

    `stages` are predicates on a record. A session reaches a stage if it has records matching that
    stage and all earlier ones, in non-decreasing time order. `conversion` is the fraction of the
    previous stage's sessions. Days on which no session reaches the first stage are omitted.
    """
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    n_stages = len(stages)
    # Encode the second and stage as one integer so that events in the same second sort by stage.
    event_keys = (
        F.when(stage, F.col("second") * n_stages + i) for i, stage in enumerate(stages)
    )
    events = F.sort_array(F.concat(*map(F.collect_set, event_keys))).alias("events")

    def advance_stage(current_stage: Column, event: Column) -> Column:
        return current_stage + (F.pmod(event, F.lit(n_stages)) == current_stage).cast(
            "int"
        )

    exits = F.array(
        *(F.aggregate("events", F.lit(i), advance_stage) for i in range(n_stages + 1))
    )
    tables = F.collect_list(
        F.when(F.size("events") > 0, F.struct("first", exits.alias("exits")))
    )
    max_stage = F.aggregate(
        F.sort_array(tables)["exits"], F.lit(0), lambda acc, table: table[acc]
    )

    stage = F.col("stage")
    reached_stage = F.col("furthest") >= stage
    previous_stage_sessions = F.lag("sessions").over(
        Window.partitionBy("start_day").orderBy(stage)
    )
    return (
        assign_sessions(aggregate_slot_spans(records, max_idle, events), max_idle)
        .groupBy("host", "session")
        .agg(max_stage.alias("furthest"))
        .filter(F.col("furthest") > 0)
        .withColumn("stage", F.explode(F.sequence(F.lit(1), F.lit(n_stages))))
        .groupBy(clock.utc_day(F.col("session")).alias("start_day"), stage)
        .agg(
            F.count_if(reached_stage).alias("sessions"),
            F.count_distinct(F.when(reached_stage, F.col("host"))).alias(
                "unique_hosts"
            ),
        )
        .withColumn("conversion", F.try_divide("sessions", previous_stage_sessions))
    )
