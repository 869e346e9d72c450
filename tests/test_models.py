"""Tests evaluating the models on held-out data and synthetic traffic with injected patterns."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.models import anomalies, forecast, next_page, robots, routes, segments
from hitmill.queries import models
from hitmill.queries.line_sql import PARSE_CTES
from hitmill.queries.navigation import TRANSITION_CTES
from hitmill.sources.dataset import SCHEMAS, read_records, read_table
from tests.odd_data import EDGE_CASE_LOG
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    get_dataset_path,
    log_line,
    create_records_df,
    collect_rows,
    run_sql,
)

HOUR, DAY = 3_600, 86_400


def test_robot_classifier_ranks_held_out_hosts_without_label_leakage(spark, tmp_path):
    records_df = read_records(spark, get_dataset_path("sf0.01"))
    labels_df = read_table(spark, get_dataset_path("sf0.01"), "host_labels")
    result = robots.train_robot_classifier(
        records_df, labels_df, str(tmp_path / "model")
    )
    rows = collect_rows(result.scores)

    scores = {host: score for host, _, score in rows}
    held_out = [
        (scores[h], is_robot)
        for h, is_robot, is_held_out in collect_rows(labels_df)
        if is_held_out and h in scores
    ]
    pairs = product(
        *(
            [score for score, is_robot in held_out if is_robot is label]
            for label in (True, False)
        )
    )
    auc = np.mean(
        [
            (robot_score > human_score) + (robot_score == human_score) / 2
            for robot_score, human_score in pairs
        ]
    )
    assert auc > 0.85 and result.held_out_auc == pytest.approx(auc)
    assert all(0 <= score <= 1 for score in scores.values())
    assert_rows_equal(robots.score_hosts(records_df, str(tmp_path / "model")), rows)

    flipped_labels_df = labels_df.withColumn(
        "is_robot", F.col("is_robot") != F.col("held_out")
    )
    retrained = robots.train_robot_classifier(
        records_df, flipped_labels_df, str(tmp_path / "again")
    )
    assert_rows_equal(retrained.scores, rows)


@pytest.mark.parametrize("verdict", [False, True])
def test_robot_classifier_handles_single_class_labels(spark, tmp_path, verdict):
    labels_df = spark.createDataFrame([("a", verdict, False)], SCHEMAS["host_labels"])
    records_df = create_records_df(spark, [log_line("a"), 'b - - [] "" 000 x'])
    result = robots.train_robot_classifier(
        records_df, labels_df, str(tmp_path / "model")
    )
    assert_rows_equal(
        result.scores, [("a", 1, float(verdict)), ("b", 1, float(verdict))]
    )
    assert result.held_out_auc is None


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    rows = collect_rows(models.host_behaviour_clusters(spark, data_dir))
    counts_sql = f"""{PARSE_CTES} SELECT host, count(*), count(DISTINCT path),
        count(*) FILTER (status BETWEEN 400 AND 599), count(*) FILTER ("method" = 'HEAD'),
        count(page) FROM records GROUP BY host"""
    assert_rows_equal(
        [row[:-1] for row in rows], collect_rows(run_sql(data_dir, counts_sql))
    )

    values = np.array([row[1:] for row in rows])
    features = np.hstack([np.log1p(values[:, :2]), values[:, 2:5] / values[:, :1]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[values[:, 5] == cluster_id] for cluster_id in range(5)]
    assert sum(map(len, clusters)) == len(rows)
    assert (
        sum(len(points) * points.var(axis=0).sum() for points in clusters)
        < 0.5 * features.size
    )


@pytest.mark.parametrize(
    ("statuses", "clusters"), [([200, 200, 200], 1), ([200, 200, 404], 2)]
)
def test_hosts_with_identical_features_share_cluster(spark, statuses, clusters):
    lines = [
        log_line(f"h{host_id}", status=status)
        for host_id, status in enumerate(statuses)
    ]
    hosts_df = segments.host_behaviour_clusters(create_records_df(spark, lines))
    assignments = dict(collect_rows(hosts_df.select("host", "cluster")))
    assert (
        assignments["h0"] == assignments["h1"]
        and len(set(assignments.values())) == clusters
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    cutoff = datetime(2024, 3, 4, tzinfo=UTC)
    result = forecast.hourly_traffic_forecast(
        read_records(spark, get_dataset_path(scale)), cutoff
    )
    hourly_sql = f"""{PARSE_CTES} SELECT date_trunc('hour', "datetime"), count(*) FROM dated GROUP BY 1"""
    counts = Counter(dict(collect_rows(run_sql(get_dataset_path(scale), hourly_sql))))

    hours, actual, predicted = zip(*sorted(collect_rows(result.hours)))
    assert list(hours) == [
        cutoff.replace(tzinfo=None) + timedelta(hours=n) for n in range(336)
    ]
    assert list(actual) == [counts[hour] for hour in hours] and min(predicted) >= 0
    baseline = [counts[hour - timedelta(weeks=1)] for hour in hours[:168]] * 2
    expected_rmses = [
        np.sqrt(np.mean(np.subtract(estimate, actual) ** 2))
        for estimate in (predicted, baseline)
    ]
    assert [result.rmse, result.repeated_week_rmse] == pytest.approx(expected_rmses)
    assert result.rmse < result.repeated_week_rmse


@pytest.mark.parametrize("volume", [5, 500, 50_000, 5_000_000])
@pytest.mark.parametrize("weekly_growth", [0, 0.02])
def test_forecast_is_robust_to_outages_and_spikes_at_any_volume(volume, weekly_growth):
    hours = np.arange(14 * 168)
    weekend_factor = np.where((hours - 5) % 168 >= 120, 0.6, 1)
    rate = (
        volume
        * (1 + weekly_growth * hours / 168)
        * (1.2 + np.sin(hours / 12 * np.pi))
        * weekend_factor
    )
    counts = np.random.default_rng(volume).poisson(rate)
    counts[:200] = counts[1_000:1_040] = counts[1_700:1_703] = 0
    counts[1_500:1_524] *= 3

    history, actual = np.split(counts.reshape(14, 168), [12])
    mse = np.mean((forecast.extrapolate_weeks(history, 2) - actual) ** 2)
    assert mse < np.mean((history[-1] - actual) ** 2.0)


@pytest.mark.parametrize("visits", [1, 10, 100, 1_000, 10_000, 100_000])
def test_forecast_does_not_overshoot_traffic_plateau(visits):
    hours = np.arange(14 * 168)
    trend = (1 - 0.3 * np.exp(-hours / 400)) * (1 + 0.005 * hours / 168)
    relative_rate = (
        trend
        * (1.2 + np.sin(hours / 12 * np.pi))
        * np.where(hours % 168 >= 120, 0.55, 1)
    )
    rng = np.random.default_rng(visits)
    counts = rng.poisson(8 * rng.poisson(visits * (relative_rate + 0.1)))
    counts[790:820] = 0
    counts[1_400:1_430] *= 2

    history, actual = np.split(counts.reshape(14, 168), [12])
    mse = np.mean((forecast.extrapolate_weeks(history, 2) - actual) ** 2)
    assert mse < np.mean((history[-1] - actual) ** 2.0)


@pytest.mark.parametrize("busy_hours", [1, 2, 5, 30, 300])
def test_forecast_from_sparse_history_is_finite_and_non_negative(busy_hours):
    rng = np.random.default_rng(busy_hours)
    for _ in range(40):
        history = np.zeros(12 * 168, dtype=int)
        history[rng.integers(0, history.size, busy_hours)] = 10 ** rng.integers(
            0, 7, busy_hours
        )
        predicted = forecast.extrapolate_weeks(history.reshape(12, 168), 2)
        assert np.isfinite(predicted).all() and (predicted >= 0).all()


def test_forecast_uses_full_history(spark):
    base_lines = [log_line(second=-hour * HOUR - 1) for hour in range(0, 20 * 168, 8)]
    old_lines = [log_line(second=-19 * 7 * DAY - 1)]
    forecasts = [
        forecast.hourly_traffic_forecast(
            create_records_df(spark, lines), BASE_TIME
        ).hours
        for lines in (base_lines, base_lines + old_lines)
    ]
    assert collect_rows(forecasts[0]) != collect_rows(forecasts[1])


def test_forecast_is_robust_to_sparse_weeks_from_bad_timestamps():
    rng = np.random.default_rng(0)
    clean_history = rng.poisson(
        500 * (1.2 + np.sin(np.arange(168) / 12 * np.pi)), (10, 168)
    )
    noisy_history = np.vstack((rng.poisson(0.05, (60, 168)), clean_history))
    expected = forecast.extrapolate_weeks(clean_history, 2)
    assert forecast.extrapolate_weeks(noisy_history, 2) == pytest.approx(
        expected, rel=0.02
    )


def test_forecast_ignores_records_at_or_after_cutoff(spark):
    history = [log_line(second=-hour * HOUR - 1) for hour in range(0, 400, 3)]
    future = [log_line(second=0)] * 50 + [log_line(second=20 * DAY)]
    forecasts = [
        forecast.hourly_traffic_forecast(
            create_records_df(spark, lines), BASE_TIME
        ).hours.drop("actual")
        for lines in (history, history + future)
    ]
    assert collect_rows(forecasts[0]) == collect_rows(forecasts[1])


def test_next_page_coverage_matches_or_beats_frequency_baseline(spark, data_dir):
    cutoff = BASE_TIME + timedelta(
        days=60 if data_dir == get_dataset_path("sf0.01") else 10
    )
    model = next_page.predict_next_pages(read_records(spark, data_dir), cutoff)
    transitions = run_sql(
        data_dir, f"{TRANSITION_CTES} SELECT instant, from_page, to_page FROM moves"
    )
    successors = defaultdict(Counter)
    test_transitions = []
    for second, source, target in sorted(
        collect_rows(transitions), key=lambda row: row[2]
    ):
        if second < cutoff.timestamp():
            successors[source][target] += 1
        else:
            test_transitions.append((source, target))

    predictions = defaultdict(dict)
    for source, rank, target, probability in sorted(collect_rows(model.predictions)):
        assert rank == len(predictions[source]) + 1 <= 3 and target != source
        assert 0 < probability <= min(predictions[source].values(), default=1)
        predictions[source][target] = probability
    assert predictions.keys() == successors.keys()
    assert all(sum(targets.values()) <= 1 for targets in predictions.values())

    model_hits = sum(
        target in predictions[source] for source, target in test_transitions
    )
    baseline_hits = sum(
        target in dict(successors[source].most_common(3))
        for source, target in test_transitions
    )
    assert model_hits >= baseline_hits
    assert model.coverage == pytest.approx(model_hits / len(test_transitions))


def test_anomaly_detection_flags_injected_attacks_but_not_steady_proxy(spark):
    rng = random.Random(4)

    def generate_browsing_lines(host, day, num_pages):
        for page_index in range(num_pages):
            second = day * DAY + page_index * 70
            status = rng.choice([200] * 30 + [404])
            yield log_line(host, second, f"/p{rng.randrange(50)}.html", status)
            yield from [log_line(host, second, "/logo.gif")] * rng.randint(1, 3)

    lines = [
        line
        for n in range(300)
        for line in generate_browsing_lines(f"h{n}", n % 10, rng.randint(1, 9))
    ]
    lines += [
        line for day in range(10) for line in generate_browsing_lines("proxy", day, 150)
    ]
    lines += [log_line("scanner", n * 20, f"/{n}.php", 404) for n in range(40)]
    lines += [
        log_line("guesser", n * 20, "/login", 401, method="POST") for n in range(40)
    ]
    lines += [log_line("scraper", n * 20, f"/p{n}.html") for n in range(40)]
    host_days_df = anomalies.score_host_days(create_records_df(spark, lines))

    assert host_days_df.count() == 313
    flagged_df = host_days_df.where(F.col("reason").isNotNull()).select(
        "host", "reason"
    )
    expected_reasons = {
        "scanner": "scanning",
        "guesser": "password_guessing",
        "scraper": "scraping",
    }
    assert_rows_equal(flagged_df, expected_reasons.items())


def test_labeled_attacks_score_higher_than_normal_host_days(spark):
    data_dir = get_dataset_path("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/host_day_labels.parquet")
    labeled_pdf = (
        models.unusual_host_days(spark, data_dir)
        .join(labels_df, ["host", "date"])
        .toPandas()
    )
    scores = {
        attack: group["score"].to_numpy()
        for attack, group in labeled_pdf.groupby("attack")
    }
    for attack in ("scan", "scrape"):
        assert np.mean(scores[attack][:, None] > scores["none"]) >= 0.9


def test_every_host_day_is_counted_and_scored(spark, data_dir):
    rows = collect_rows(models.unusual_host_days(spark, data_dir))
    counts_sql = f"""{PARSE_CTES} SELECT host, "date", count(*), count(*) FILTER (status = 404),
        count(*) FILTER (status = 401), count(page), max(in_minute)
        FROM (SELECT *, count(*) OVER (PARTITION BY host, "date", floor(instant / 60)) AS in_minute
              FROM dated)
        GROUP BY 1, 2"""
    assert_rows_equal(
        [row[:-2] for row in rows], collect_rows(run_sql(data_dir, counts_sql))
    )
    assert all(
        0 <= score < np.inf and (score >= 4) == bool(reason)
        for *_, score, reason in rows
    )


def test_path_templates_replace_parameters_and_keep_static_segments(spark):
    slugs = ["".join(letters) for letters in product("xyz", repeat=3)]
    paths = [f"/users/{slug}/{tab}" for slug in slugs for tab in ("posts", "likes")]
    paths += ["/users/me/posts"] * 60 + [f"/news/{slug}-7.html" for slug in slugs]
    paths += [f"/img/{n}.png?v=1" for n in range(3)] + ["http://site.example/IMG/4.PNG"]
    paths += [
        "/",
        "/api/health",
        "/api/version",
        "/f/123e4567-e89b-12d3-a456-426614174000",
        "*",
    ]
    templates_df = routes.infer_path_templates(
        create_records_df(spark, [log_line(path=path) for path in paths])
    )

    expected = [
        ("/users/{slug}/posts", 27, 27),
        ("/users/{slug}/likes", 27, 27),
        ("/users/me/posts", 1, 60),
        ("/news/{slug}.html", 27, 27),
        ("/img/{id}.png", 4, 4),
        *(
            (template, 1, 1)
            for template in ("/", "/api/health", "/api/version", "/f/{id}")
        ),
        (routes.NOT_A_PATH, 1, 1),
    ]
    assert_rows_equal(
        templates_df.select("template", "resources", "requests"), expected
    )


def test_path_templates_for_deep_crawler_trap_are_inferred_in_one_pass(
    spark, monkeypatch
):
    trap_paths = ["/loop" * depth + "/" for depth in range(1, 201)]
    leaf_paths = [f"{trap_paths[-1]}{letter}.html" for letter in "abcdefghijkl"]
    fold_spy = Mock(wraps=routes._fold)
    monkeypatch.setattr(routes, "_fold", fold_spy)
    records_df = create_records_df(
        spark,
        [log_line(path=path) for path in trap_paths + leaf_paths + leaf_paths[-1:]],
    )

    expected = [(path, path) for path in trap_paths] + [
        (trap_paths[-1] + "{slug}.html", leaf_paths[-1])
    ]
    assert_rows_equal(
        routes.infer_path_templates(records_df).select("template", "example"), expected
    )
    assert fold_spy.call_count == 1


def test_path_templates_cover_all_requests_and_resources(spark):
    records_df = read_records(spark, get_dataset_path("sf0.01")).unionByName(
        create_records_df(spark, EDGE_CASE_LOG)
    )
    templates, resource_counts, request_counts, *_ = zip(
        *collect_rows(routes.infer_path_templates(records_df))
    )
    assert sum(request_counts) == records_df.count()
    assert sum(resource_counts) == records_df.select("resource").distinct().count()
    assert len(set(templates)) == len(templates) < sum(resource_counts) / 10
