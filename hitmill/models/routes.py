"""Infer route templates such as `/news/{slug}/{id}.html` from request paths.

Segments that match an identifier pattern are replaced with placeholders first. The rest are
inferred top-down from the root: when a route has many distinct children of the same kind, they are
treated as values of a path parameter rather than as separate routes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import measures
from hitmill.workspace import materialize

NOT_A_PATH = "(not a path)"

_STEM = r"(?<=/)(?:{})(?=[/.]|\z)"
_IDENTIFIER = _STEM.format(
    r"\d+|[0-9a-f]{16,}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
)
_NUMBERED_SLUG = _STEM.format(r"[\w-]+-\d+")
_SCHEME_AND_HOST = r"^https?://[^/]*"
# Captures a segment's stem, its kind (a slash for a directory, else any extension) and the rest.
_NEXT_SEGMENT = r"(?s)^([^/]*(?=/)|[^.]*)(/|.*)(.*)"

_TOTALS = ("resources", "requests", "failed_requests", "bytes")


def infer_path_templates(
    records: DataFrame,
    min_variants: int = 10,
    min_section_share: float = 0.001,
    min_sibling_share: float = 0.5,
) -> DataFrame:
    """Aggregate traffic per route, with its resource count and top resource as `example`.

    A route's children collapse into a placeholder if at least `min_variants` are of the same kind.
    A child stays literal if it has at least `min_sibling_share` of their requests or, at the top
    level, `min_section_share` of all requests. Case and query strings are ignored.
    """
    resources = records.groupBy("resource").agg(
        F.lit(1).alias("resources"),
        F.count("*").alias("requests"),
        measures.count_failures().alias("failed_requests"),
        measures.sum_bytes().alias("bytes"),
        F.struct((-F.count("*")).alias("rarity"), "resource").alias("example"),
    )
    routes = materialize(
        _aggregate_routes(
            resources.withColumns(_normalize_by_pattern(F.col("resource")))
        )
    )
    section_threshold = F.lit(
        min_section_share * (routes.agg(F.sum("requests")).first()[0] or 0)
    )
    sibling_threshold = min_sibling_share * F.col("sibling_requests")

    depth = 0
    while (levels_to_skip := _next_collapsible_depth(routes, min_variants)) is not None:
        depth += levels_to_skip + 1
        segments = _split_next_segment(
            routes.withColumn("folders", F.lit(levels_to_skip))
        )
        routes = materialize(
            _fold(
                segments,
                min_variants,
                section_threshold if depth == 1 else sibling_threshold,
            )
        )

    full_routes = routes.withColumns(
        {"template": F.concat("template", "rest"), "rest": F.lit("")}
    )
    return _aggregate_routes(full_routes).select(
        "template",
        "resources",
        "requests",
        "failed_requests",
        F.col("bytes").try_cast("long").alias("total_bytes"),
        F.col("example.resource").alias("example"),
    )


def _normalize_by_pattern(resource: Column) -> dict[str, Column]:
    """Return the initial `template` (the root) and the normalized `rest` of the path."""
    path = F.regexp_replace(F.lower(resource), _SCHEME_AND_HOST, "")
    normalized = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER, "{id}"), _NUMBERED_SLUG, "{slug}"
    )
    is_path = path.startswith("/")
    return {
        "template": F.when(is_path, "/").otherwise(NOT_A_PATH),
        "rest": F.when(is_path, F.substr(normalized, F.lit(2))).otherwise(""),
    }


def _next_collapsible_depth(routes: DataFrame, min_variants: int) -> int | None:
    """Return the number of directories before the next collapsible level, or None if none is left.

    Skipping them in one step avoids a pass per level on deeply nested paths such as crawler traps.
    """
    levels = F.explode(F.sequence(F.lit(0), F.regexp_count("rest", F.lit("/"))))
    sibling_groups = (
        _split_next_segment(routes.withColumn("folders", levels))
        .groupBy("folders", F.xxhash64("template"), "kind")
        .agg(F.count_distinct("stem").alias("variants"))
    )
    return (
        sibling_groups.filter(F.col("variants") >= min_variants)
        .agg(F.min("folders"))
        .first()[0]
    )


def _split_next_segment(routes: DataFrame) -> DataFrame:
    """Move `folders` directories into the template and extract the next `stem` and `kind`, if any."""
    prefix_length = F.expr(
        "length(substring_index(rest, '/', folders)) + least(folders, 1)"
    )
    shifted = routes.withColumns(
        {
            "template": F.concat("template", F.left("rest", prefix_length)),
            "rest": F.substr("rest", prefix_length + 1),
        }
    )
    stem, kind, rest = (
        F.regexp_extract("rest", _NEXT_SEGMENT, group) for group in (1, 2, 3)
    )
    stem = F.when(F.col("rest") != "", stem)
    return shifted.withColumns({"stem": stem, "kind": kind, "rest": rest})


def _fold(steps: DataFrame, min_variants: int, keeps_name_from: Column) -> DataFrame:
    group_keys = ["template", "kind"]
    # Materialize both sides so that Spark's skew join handling can split a large sibling group.
    children = materialize(
        steps.groupBy(*group_keys, "stem").agg(
            F.sum("requests").alias("child_requests")
        )
    )
    collapsible_groups = materialize(
        children.groupBy(*group_keys)
        .agg(
            F.count("stem").alias("variants"),
            F.sum("child_requests").alias("sibling_requests"),
        )
        .filter(F.col("variants") >= min_variants)
    )
    stem = F.col("stem")
    placeholder = F.when(stem.rlike(r"\d|^\{id\}"), "{id}").otherwise("{slug}")
    replacements = (
        children.join(collapsible_groups, group_keys)
        .filter((F.col("child_requests") < keeps_name_from) & (stem != ""))
        .select(*group_keys, "stem", placeholder.alias("placeholder"))
    )
    template = F.concat_ws("", "template", F.coalesce("placeholder", "stem"), "kind")
    return _aggregate_routes(
        steps.join(replacements, [*group_keys, "stem"], "left").withColumn(
            "template", template
        )
    )


def _aggregate_routes(routes: DataFrame) -> DataFrame:
    example = F.min("example").alias("example")
    return routes.groupBy("template", "rest").agg(
        *measures.sum_columns(*_TOTALS), example
    )
