"""An exact set-overlap join that finds item pairs sharing a minimum number of groups.

Items may be files and groups their lines, or items pages and groups the baskets containing them.
Generating all pairs within a group is quadratic in its size, so the input is pruned first, without
affecting the result:

1. Items that are in too few groups to reach the threshold are dropped.
2. Groups with identical members are deduplicated into one weighted group.
3. Each item's largest groups, up to about half the threshold in weight, form its suffix, and the
   rest form its prefix. A pair that reaches the threshold must share a prefix group, so candidates
   are generated from prefixes alone, and suffixes are probed only for those candidates. This is
   the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.measures import sum_where
from hitmill.workspace import materialize

_MEMBERS_PER_SALT = 256


def overlapping_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs `item_a < item_b` with their `shared`, `size_a` and `size_b` group counts.

    `memberships` must contain distinct rows of `item` and `group`. It is read twice, so pass a
    table or a materialized DataFrame.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    item_sizes = materialize(
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    members = materialize(
        _deduplicate_groups(memberships.join(item_sizes, "item", "left_semi"))
    )
    max_suffix_weight = min((min_shared + 1) // 2, min_shared - 1)
    members = materialize(
        members.join(
            materialize(_compute_prefix_bounds(members, max_suffix_weight)), "item"
        )
    )
    candidates = materialize(
        _count_prefix_overlaps(members).filter(
            F.col("shared") + F.col("aside") >= min_shared
        )
    )
    return (
        candidates.select("item_a", "item_b", "shared")
        .unionByName(_find_suffix_overlaps(candidates, members))
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .join(item_sizes.toDF("item_a", "size_a"), "item_a")
        .join(item_sizes.toDF("item_b", "size_b"), "item_b")
        .select("item_a", "item_b", "shared", "size_a", "size_b")
    )


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate groups by member set, adding `width` (member count) and `weight` (group count).

    Member sets are compared by a 128-bit fingerprint, so no task has to hold a whole set.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    groups = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("width"), *hashes)
        .filter(F.col("width") > 1)
        .groupBy("width", "half_1", "half_2")
        .agg(F.min("group").alias("group"), F.count("*").alias("weight"))
    )
    return memberships.join(groups.select("group", "width", "weight"), "group")


def _compute_prefix_bounds(members: DataFrame, max_suffix_weight: int) -> DataFrame:
    """Compute each item's maximum prefix group width (`widest`) and suffix weight (`aside`)."""
    width_desc_window = Window.partitionBy("item").orderBy(F.desc("width"))
    is_suffix = F.col("this_wide") <= max_suffix_weight
    return (
        members.groupBy("item", "width")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("this_wide", F.sum("weight").over(width_desc_window))
        .groupBy("item")
        .agg(
            F.max(F.when(~is_suffix, F.col("width"))).alias("widest"),
            sum_where(is_suffix, "weight").alias("aside"),
        )
        .filter(F.col("widest").isNotNull())
    )


def _count_prefix_overlaps(members: DataFrame) -> DataFrame:
    """Sum the weights of the groups in both items' prefixes, per pair.

    Any other shared groups are in the suffix of the `narrower` item, whose weight is `aside`.
    Large prefix groups are salted to spread the self-join across tasks.
    """
    prefix = members.filter(F.col("width") <= F.col("widest"))
    n_salts = F.ceil(F.col("width") / _MEMBERS_PER_SALT)
    left = prefix.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).alias("a")
    right = prefix.withColumn("lane", F.pmod(F.xxhash64("item"), n_salts)).alias("b")
    narrower = F.least(
        F.struct("a.widest", "a.item", "a.aside"),
        F.struct("b.widest", "b.item", "b.aside"),
    )
    return (
        left.join(right, ["group", "lane"])
        .filter(F.col("a.item") < F.col("b.item"))
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            narrower["item"].alias("narrower"),
            narrower["aside"].alias("aside"),
        )
        .agg(F.sum("a.weight").alias("shared"))
    )


def _find_suffix_overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per suffix group of a candidate's narrower item that contains the other."""
    suffix = members.filter(F.col("width") > F.col("widest"))
    other = F.when(F.col("narrower") == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    return (
        candidates.join(
            suffix.select(F.col("item").alias("narrower"), "group"), "narrower"
        )
        .select("item_a", "item_b", other.alias("item"), "group")
        .join(members, ["item", "group"])
        .select("item_a", "item_b", F.col("weight").alias("shared"))
    )
