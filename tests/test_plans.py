"""Physical plan properties that matter at scale but are not visible in small test results."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hitmill.functions.grammar import FIELDS
from hitmill.models import behaviour
from hitmill.operators import (
    audience,
    clean,
    graphs,
    navigation,
    parse,
    quality,
    reports,
    traffic,
)
from hitmill.plans import load
from hitmill.queries.content import cache_savings
from hitmill.session import session_settings
from hitmill.sources import log_table
from hitmill.sources.dataset import read_table
from hitmill.workspace import materialize
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    create_lines_df,
    log_line,
    corrupt_data_files,
    get_table_file_mtimes,
)

SECONDS_PER_DAY = 86_400
# The JVM interprets longer methods instead of JIT-compiling them, which is about ten times slower.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def lines(spark):
    return read_table(spark, get_dataset_path("sf0.001"), "log_lines")


@pytest.fixture
def loaded(spark, table):
    lines = [log_line(f"h{i}", i % 4 * SECONDS_PER_DAY) for i in range(400)]
    load.load_rows(parse.to_stored_rows(create_lines_df(spark, lines)), table)
    return table


@pytest.fixture
def graph_plans(explain, monkeypatch):
    """Capture the executed plan of each intermediate table that a graph algorithm materializes."""
    plans = []

    def capture_plan(df):
        df.toArrow()
        plans.append(explain(df).partition("== Initial Plan ==")[0])
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", capture_plan)
    return plans


@pytest.fixture
def ring(spark):
    return spark.range(6).selectExpr(
        "id AS source", "(id + 1) % 6 AS target", "1 AS weight"
    )


@pytest.mark.parametrize(
    "operator",
    [
        reports.daily_traffic,
        traffic.weekday_hour_profile,
        audience.host_profiles,
        navigation.distinct_views,
        lambda records: behaviour.count_behaviour(records, "host"),
        lambda records: records.select(*parse.RECORD_COLUMNS),
    ],
)
def test_line_regex_runs_once_in_compiled_jvm_code(spark, explain, lines, operator):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = operator(parse.enrich_logs(lines))
        plan = explain(result)
        code = explain(result, "codegen")

    assert plan.count("FileScan") == plan.count("regexp_extract_all(line") == 1
    assert plan.count("RLIKE(time") == 1
    assert "Python" not in plan and "ReadSchema: struct<line:string>" in plan
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    assert max(method_sizes) <= HUGE_METHOD_LIMIT


def test_cache_savings_filters_requests_in_compiled_jvm_code(spark, explain):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = cache_savings(spark, get_dataset_path("sf0.001"))
        plan = explain(result)
        code = explain(result, "codegen")

    assert plan.count("regexp_extract_all(line") == plan.count("RLIKE(time") == 1
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    assert max(method_sizes) <= HUGE_METHOD_LIMIT


def test_report_parses_only_required_fields(explain, lines):
    plan = explain(reports.busiest_hosts(parse.enrich_logs(lines)))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert "time#" not in plan and "request#" not in plan


def test_status_filter_is_pushed_down(spark, explain, loaded):
    plan = explain(
        reports.not_found_total(log_table.scan_log_table(spark, loaded)), "formatted"
    )
    assert "EqualTo(status,404)" in plan and "ReadSchema: struct<status:int>" in plan


@pytest.mark.parametrize(
    "operator",
    [
        reports.busiest_hosts,
        lambda df: df.agg(F.count_distinct("host"), F.count_distinct("request")),
        lambda df: quality.reload_impact(df, df),
    ],
)
def test_split_scans_disables_bucketed_scan(spark, explain, loaded, operator):
    assert "Bucketed: true" in explain(operator(spark.table(loaded)))
    with log_table.split_scans(spark):
        assert "Bucketed: true" not in explain(
            operator(log_table.scan_log_table(spark, loaded))
        )


def test_host_lookup_prunes_to_one_bucket(spark, loaded):
    bucket_expr = log_table.get_table_layout(spark, loaded).bucket()
    [bucket_id] = spark.createDataFrame([("h7",)], ["host"]).select(bucket_expr).first()
    corrupt_data_files(spark, loaded, spared=rf"_0*{bucket_id}\.")
    history = audience.host_history(log_table.scan_log_table(spark, loaded), "h7")
    assert_rows_equal(history, [("04/Jan/2024", 1, 1, 0, 100)])


def test_date_range_report_prunes_partitions(spark, loaded):
    corrupt_data_files(spark, loaded, spared="02%2FJan")
    day = date(2024, 1, 2)
    report = traffic.date_range_report(
        log_table.scan_log_table(spark, loaded), day, day
    )
    assert_rows_equal(report, [(day, 100, 100, 0, 100.0)])


def test_reload_preview_prunes_partitions_with_many_partition_keys(spark, loaded):
    corrupt_data_files(spark, loaded, spared="02%2FJan")
    lines = [
        log_line("h1", SECONDS_PER_DAY),
        "junk",
        *(f'a - - [{key}] "" 200 1' for key in range(12_000)),
    ]
    stored_df = log_table.scan_log_table(spark, loaded)
    preview = load.preview_reload(create_lines_df(spark, lines), stored_df)
    assert_rows_equal(preview.filter("old_rows > 0"), [("02/Jan/2024", 100, 1, 99, 0)])


def test_merge_shuffles_large_batch_once(spark, explain, lines):
    records = parse.extract_fields(lines).select(*FIELDS)
    incoming_df = materialize(records)
    existing_df = materialize(records.filter("status_text = '200'"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = clean.find_new_records(incoming_df, existing_df)
        assert set(new_df.toArrow()["status_text"].to_pylist()) & {"200", "404"} == {
            "404"
        }
    assert "ReusedExchange" in explain(new_df)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, table):
    line = F.format_string(log_line("proxy", path="/%d"), "id").alias("line")
    stored_df = parse.to_stored_rows(spark.range(40_000, numPartitions=8).select(line))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        assert load.load_rows(stored_df, table) == 40_000
    assert len(get_table_file_mtimes(spark, table)) >= 4


def test_bfs_uses_skew_join_for_hub_edges_in_every_iteration(
    spark, explain, monkeypatch
):
    plans = []

    def capture_plan(df):
        df.toArrow()
        plans.append(explain(df).partition("== Initial Plan ==")[0])
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", capture_plan)
    skew_join_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    star_edges = spark.range(1, 20_000, numPartitions=8).selectExpr(
        "0L AS source", "id AS target"
    )
    with session_settings(spark, skew_join_conf):
        graphs.breadth_first_search(
            spark.range(1).toDF("node"), star_edges.union(star_edges)
        )
    assert max(plan.count("skew=true") for plan in plans) == 8


def test_page_rank_does_not_broadcast_scores_or_graph(
    spark, explain, graph_plans, ring
):
    scores = graphs.page_rank(spark.range(6).toDF("node"), ring)
    assert_rows_equal(scores, [(node, 1 / 6) for node in range(6)])
    assert not any("Broadcast" in plan for plan in [*graph_plans, explain(scores)])


def test_bfs_iterations_do_not_broadcast_depths_or_edges(spark, graph_plans, ring):
    depths = graphs.breadth_first_search(spark.range(1).toDF("node"), ring)
    assert_rows_equal(
        depths, [(0, 0, None), *((node, node, node - 1) for node in range(1, 6))]
    )
    iteration_plan = max(graph_plans, key=lambda plan: plan.count("Join"))
    assert iteration_plan.count("Join") == 8 and "Broadcast" not in iteration_plan


def test_connected_components_does_not_broadcast_iteration_results(spark, graph_plans):
    edges = spark.range(200_000).selectExpr(
        "id % 1000 AS source", "pmod(hash(id), 1000) AS target"
    )
    # The edges exceed the broadcast threshold, but the node values would fit under it.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        labels = graphs.connected_components(edges)
    assert_rows_equal(labels.groupBy("component").count().select("count"), [(1_000,)])
    assert max(plan.count("BroadcastExchange") for plan in graph_plans) <= 2


def test_bfs_on_long_chain_prunes_visited_dense_subgraph(spark, monkeypatch):
    row_counts, table_dirs = [], []

    def capture_table_stats(df):
        table = materialize(df)
        row_counts.append(table.count())
        table_dirs.append(Path(table.inputFiles()[0].removeprefix("file:")).parent)
        return table

    monkeypatch.setattr(graphs, "materialize", capture_table_stats)
    dense_edges = spark.range(10_000).selectExpr(
        "id DIV 100 AS source", "id % 100 AS target"
    )
    chain_edges = spark.range(99, 118).selectExpr(
        "id AS source", "explode(array(0, id + 1)) AS target"
    )
    depths = graphs.breadth_first_search(
        spark.range(1).toDF("node"), dense_edges.union(chain_edges)
    )

    assert_rows_equal(depths.filter("node = 118"), [(118, 20, 117)])
    assert sum(row_count > 200 for row_count in row_counts) == 2
    assert [table_dir for table_dir in table_dirs if table_dir.exists()] == table_dirs[
        -1:
    ]
