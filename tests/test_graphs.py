"""Tests comparing graph algorithms and the overlap join with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from hitmill.operators import graphs, navigation
from hitmill.operators.overlap import overlapping_pairs
from hitmill.queries import navigation as navigation_queries
from tests.support import (
    assert_rows_equal,
    log_line,
    create_records_df,
    collect_rows,
    run_sql,
)


def load_page_graph(data_dir):
    ctes = navigation_queries.TRANSITION_CTES
    pages = run_sql(data_dir, f"{ctes} SELECT DISTINCT page FROM page_views")[
        "page"
    ].to_pylist()
    return pages, collect_rows(
        run_sql(data_dir, f"{ctes} SELECT from_page, to_page FROM moves")
    )


def solve_page_rank(pages, edges):
    page_index = {page: i for i, page in enumerate(pages)}
    weights = np.zeros((len(pages), len(pages)))
    for source, target in edges:
        weights[page_index[target], page_index[source]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(pages)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            pages, np.linalg.solve(coefficients, np.full(len(pages), 0.15 / len(pages)))
        )
    )


def compute_bfs_depths(pages, edges):
    visited = {"/": (0, None)} if "/" in pages else {}
    for depth in range(len(pages)):
        frontier = {page for page, (level, _) in visited.items() if level == depth}
        for source, target in sorted(edge for edge in edges if edge[0] in frontier):
            visited.setdefault(target, (depth + 1, source))
    return [(page, *visited.get(page, (None, None))) for page in pages]


def build_graph_from_routes(spark, *routes):
    lines = [
        log_line(f"h{host_id}", second, page)
        for host_id, route in enumerate(routes)
        for second, page in enumerate(route)
    ]
    pages = sorted({page for route in routes for page in route})
    edges = [edge for route in routes for edge in pairwise(route)]
    return create_records_df(spark, lines), pages, edges


def test_page_rank_matches_exact_solution(spark, data_dir):
    scores = dict(collect_rows(navigation_queries.page_rank(spark, data_dir)))
    assert scores == pytest.approx(
        solve_page_rank(*load_page_graph(data_dir)), rel=1e-7
    )


def test_page_rank_handles_dangling_nodes_spider_trap_and_isolated_page(spark):
    routes = ["/", "/end/"], ["/", "/end/"], ["/", "/a/", "/b/", "/a/"], ["/alone/"]
    records_df, pages, edges = build_graph_from_routes(spark, *routes)
    scores = dict(collect_rows(navigation.page_rank(records_df)))
    assert scores == pytest.approx(solve_page_rank(pages, edges), rel=1e-7)


def test_click_depth_matches_reference_bfs(spark, data_dir):
    depths_df = navigation_queries.click_depth(spark, data_dir)
    assert_rows_equal(depths_df, compute_bfs_depths(*load_page_graph(data_dir)))


@pytest.mark.parametrize("start", ["/", "/elsewhere/"])
def test_click_depth_follows_long_chains_and_breaks_ties(spark, start):
    chain = [start, *(f"/{step}/" for step in range(17))]
    routes = (
        chain,
        [start, "/b/", "/tie/"],
        [start, "/a/", "/tie/"],
        ["/island/", start],
    )
    records_df, pages, edges = build_graph_from_routes(spark, *routes)
    assert_rows_equal(
        navigation.click_depth(records_df), compute_bfs_depths(pages, edges)
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    groups = [
        range(1_000),
        range(1_000, 3_000),
        *(range(n, n + 2) for n in range(3_000, 3_100, 2)),
    ]
    edges = [*pairwise(groups[0]), (0, 1), (1, 0), (5, 5), (9_999, 9_999)]
    edges += [(node, group[0]) for group in groups[1:] for node in group[1:]]
    components = defaultdict(list)
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    for node, component in collect_rows(labels_df.select("node", "component")):
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == [list(group) for group in groups]


@pytest.mark.parametrize("min_shared", [1, 3, 8])
def test_overlap_join_is_exact_with_large_and_duplicate_groups(spark, min_shared):
    rng = random.Random(min_shared)
    groups = [rng.sample(range(25), rng.randint(1, 6)) for _ in range(250)]
    groups += [
        range(400),
        range(300),
        range(10, 320),
        *[[398, 399]] * 2,
        *[[30, 31, 32]] * 7,
    ]
    memberships = [
        (item, group_id) for group_id, group in enumerate(groups) for item in group
    ]

    set_sizes = Counter(item for item, _ in memberships)
    overlaps = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n, set_sizes[a], set_sizes[b])
        for (a, b), n in overlaps.items()
        if n >= min_shared
    ]
    memberships_df = spark.createDataFrame(memberships, ["item", "group"])
    assert_rows_equal(overlapping_pairs(memberships_df, min_shared), expected)


def test_overlap_join_avoids_pair_explosion_with_one_hot_key(spark):
    items_df = spark.range(200_000)
    skewed_df = items_df.selectExpr(
        "id AS item", "explode(array(-1, id, -id - 9)) AS group"
    )
    matching_pair_df = spark.createDataFrame(
        [(7, -2), (8, -2), (7, -3), (8, -3)], ["item", "group"]
    )
    assert_rows_equal(
        overlapping_pairs(skewed_df.union(matching_pair_df), 3), [(7, 8, 3, 5, 5)]
    )


def test_overlap_join_avoids_pair_explosion_with_two_hot_keys(spark):
    items_df = spark.range(200_000)
    skewed_df = items_df.selectExpr("id AS item", "explode(array(-1, -2, id)) AS group")
    matching_pair_df = spark.createDataFrame([(7, -3), (8, -3)], ["item", "group"])
    assert_rows_equal(
        overlapping_pairs(skewed_df.union(matching_pair_df), 3), [(7, 8, 3, 4, 4)]
    )
