"""Set-overlap self-join: find pairs of members sharing at least k groups, without enumerating all pairs in large groups.

Regular groups use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two members that share k groups still match
on at least one if each excludes its k - 1 largest (its *suffix*). Suffixes are then looked up for candidate pairs only.

A *large* group (``is_crowd``) is never self-joined on its members. Members with identical large groups form an
equivalence class, represented by its *leader*. Classes are joined on each k-subset of their large groups, so every match
shares k. Only a *heavy* class (``is_busy``), which has too many large groups to enumerate the subsets, is joined to the
other classes on each large group. Two heavy classes aggregate their shared large groups during that join, so the
lookups per pair do not grow with the number of large groups.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tendermill.functions.numbers import total
from tendermill.operators.joins import lookup, skew_safe_join, with_group_totals
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

# A class in more large groups than this has too many k-subsets to enumerate.
_MAX_LISTED_LARGE_GROUPS = 8
# Hash heavy classes into at least this many blocks, so that block pairs are balanced even across few partitions.
_MIN_BLOCKS = 8

PairMeasure = Callable[[Column, Column], Column]


class GroupSizeThresholds(NamedTuple):
    """Group size thresholds that select the join strategy without affecting which pairs are found.

    Groups of up to ``small`` members are cheaper to self-join than to look up, and groups above ``crowd`` are large
    groups. Note that the ``is_large`` column marks every group above ``small``; ``is_crowd`` marks large groups.
    """

    small: int = 16
    crowd: int = 128


class Overlaps(NamedTuple):
    """Member pairs that share k groups, in a form that stays compact even when all members of large groups qualify.

    ``pairs`` (``member_a``, ``member_b``, ``shared_crowds`` and the measures) holds pairs that share at least one regular
    group. ``classes`` maps each member of k or more large groups to its ``leader`` and class size (``twins``).
    ``class_pairs`` holds leader pairs, including self-pairs, that share k large groups, with measures over those groups
    only. If such a pair is heavy (``is_busy``), its measures apply to all members of both classes.
    """

    pairs: DataFrame
    classes: DataFrame
    class_pairs: DataFrame
    crowd_entries: DataFrame


def equivalence_classes(memberships: DataFrame) -> DataFrame:
    """Assign each ``member`` to the class of members with identical groups.

    ``leader`` is the smallest member of the class and ``twins`` is its size. Group sets are compared by a 128-bit digest.
    """
    digest = array(*[bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)])
    members = memberships.groupBy("member").agg(digest.alias("digest"))
    return with_group_totals(
        members, ["digest"], leader=F.min("member"), twins=count("*")
    ).drop("digest")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``member`` and ``partner``, keeping its other columns."""
    stack_sql = "stack(2, member_a, member_b, member_b, member_a) AS (member, partner)"
    return pairs.selectExpr(stack_sql, "* EXCEPT (member_a, member_b)")


def _entries(
    memberships: DataFrame, min_shared: int, sizes: GroupSizeThresholds
) -> DataFrame:
    """Return the memberships that can contribute to a pair, annotated for prefix filtering.

    Groups are ranked by size. A member's ``cut`` is the rank of its k-th largest group, ``crowds`` is its number of large
    groups and ``spare`` is its suffix length. The suffix (``is_aside``) contains all large groups, plus any group ranked
    above the cut that is not small.
    """
    rank = shiftleft(count("*"), 24) + pmod(xxhash64("group"), lit(1 << 24))
    size_flags = alias_columns(
        is_large=count("*") > sizes.small, is_crowd=count("*") > max(sizes)
    )
    groups = memberships.groupBy("group").agg(
        *alias_columns(size=count("*"), rank=rank), *size_flags
    )
    entry = struct(*memberships.drop("group", "member").columns or [lit(True)]).alias(
        "entry"
    )
    ranked = materialize(
        lookup(
            memberships.select("group", "member", entry),
            groups.where("size > 1"),
            "group",
        )
    )

    # The row number limit is pushed below the shuffle, so even a member of many groups shuffles only k rows per task.
    row_number = F.row_number().over(Window.partitionBy("member").orderBy(desc("rank")))
    top_groups = ranked.select(
        "member", "rank", "is_large", row_number.alias("place")
    ).where(col("place") <= min_shared)
    member_aggregates = alias_columns(
        cut=F.max(when(col("place") == min_shared, col("rank"))),
        crowds=count("is_crowd"),
        spare=greatest(
            count("is_crowd"), count_if(col("is_large") & (col("place") < min_shared))
        ),
    )
    members = (
        union_by_name(
            [top_groups, ranked.where("is_crowd").select("member", "is_crowd")]
        )
        .groupBy("member")
        .agg(*member_aggregates)
    )
    entries = lookup(ranked, members.where("cut IS NOT NULL"), "member")
    is_suffix = expr("is_crowd OR is_large AND rank > cut")
    is_heavy = col("crowds") > max(_MAX_LISTED_LARGE_GROUPS, min_shared - 1)
    return materialize(
        entries.withColumns({"is_aside": is_suffix, "is_busy": is_heavy})
    )


def _alias_pair_side(entries: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    return entries.selectExpr(
        "group", f"member AS member_{side}", f"entry AS {side}", *extra_columns
    )


def _sum_measures(measures: Mapping[str, PairMeasure]) -> list[Column]:
    return [
        F.sum(measure(col("a"), col("b"))).alias(name)
        for name, measure in measures.items()
    ]


def _candidate_pairs(
    entries: DataFrame, min_shared: int, measures: Mapping[str, PairMeasure]
) -> DataFrame:
    """Self-join the prefixes. Any other group a pair shares is in the suffix of ``a``, which is heavy only if both are."""
    # The join multiplies rows, so fix the partition count to stop AQE from coalescing its small input partitions.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_entries = entries.where("NOT is_aside").repartition(num_partitions, "group")
    return (
        _alias_pair_side(
            prefix_entries, "a", "cut AS cut_a", "is_busy AS busy_a", "spare"
        )
        .join(
            _alias_pair_side(prefix_entries, "b", "cut AS cut_b", "is_busy AS busy_b"),
            "group",
        )
        .where(
            "if(busy_a = busy_b, cut_a < cut_b OR (cut_a = cut_b AND member_a < member_b), busy_b)"
        )
        .groupBy("member_a", "member_b", "spare")
        .agg(*_sum_measures(measures), lit(0).alias("shared_crowds"))
        .where(col("shared") + col("spare") >= min_shared)
        .drop("spare")
    )


def _heavy_leader_overlaps(
    leader_entries: DataFrame, measures: Mapping[str, PairMeasure]
) -> DataFrame:
    """Sum the measures of heavy leader pairs over their shared large groups, up to the lower cut (that of ``a``).

    Pairs with equal cuts appear in both orders, one of them flagged ``is_mirror``. All rows for a pair of leader blocks
    go to one partition, so the aggregation completes locally and the exploded pairs are never shuffled.
    """
    num_partitions = int(
        leader_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_keys = ("block_a", "block_b")
    block_id = pmod(
        xxhash64("member"), lit(max(math.isqrt(num_partitions), _MIN_BLOCKS))
    )
    prefix_entries = leader_entries.where("is_busy AND rank <= cut")
    blocks = prefix_entries.groupBy("group", block_id).agg(
        collect_list(struct("cut", "member", "entry"))
    )
    left, right = (
        blocks.toDF("group", f"block_{side}", f"part_{side}") for side in "ab"
    )
    joined = (
        left.join(right, "group").drop("group").repartition(num_partitions, *block_keys)
    )
    for side in "ab":
        joined = joined.selectExpr(
            f"* EXCEPT (part_{side})",
            f"inline(part_{side}) AS (cut_{side}, member_{side}, {side})",
        )
    by_pair = joined.where("cut_a <= cut_b").groupBy(
        *block_keys, "member_a", "member_b", expr("cut_a = cut_b AS is_tie")
    )
    return by_pair.agg(*_sum_measures(measures)).selectExpr(
        "member_a",
        "member_b",
        *measures,
        "shared AS shared_crowds",
        "is_tie AND member_a > member_b AS is_mirror",
    )


def _add_leader_overlaps(
    pairs: DataFrame, classes: DataFrame, leader_overlaps: DataFrame
) -> DataFrame:
    """Add the measures that ``_heavy_leader_overlaps`` computed for each pair's class leaders to the pair's own."""
    measure_names = pairs.drop("member_a", "member_b").columns
    for side in "ab":
        leaders = classes.selectExpr(
            f"member AS member_{side}", f"leader AS leader_{side}"
        )
        pairs = lookup(pairs, leaders, f"member_{side}", "left")
        pairs = pairs.withColumn(
            f"leader_{side}", coalesce(f"leader_{side}", f"member_{side}")
        )
    leader_measures = leader_overlaps.select(
        *alias_columns(
            leader_a=col("member_a"),
            leader_b=col("member_b"),
            met=struct(*measure_names),
        )
    )
    totals = {name: col(name) + zeroifnull(f"met.{name}") for name in measure_names}
    return lookup(pairs, leader_measures, ["leader_a", "leader_b"], "left").select(
        "member_a", "member_b", *alias_columns(**totals)
    )


def _verify_candidates(
    pairs: DataFrame,
    entries: DataFrame,
    min_shared: int,
    measures: Mapping[str, PairMeasure],
) -> DataFrame:
    """Add the few shared groups in the suffix of ``a`` that are not yet counted, and keep pairs sharing at least k."""
    uncounted = entries.where("is_aside AND (NOT is_busy OR rank > cut)")
    a = col("a")
    b = col("b")
    with_suffix = lookup(pairs, _alias_pair_side(uncounted, "a"), "member_a", "left")
    probed = lookup(
        with_suffix,
        _alias_pair_side(entries.where("is_large"), "b", "is_crowd"),
        ["group", "member_b"],
        "left",
    )
    totals = {
        name: first(name) + total(when(b.isNotNull(), measure(a, b)))
        for name, measure in measures.items()
    }
    totals["shared_crowds"] = first("shared_crowds") + count_if("is_crowd")
    return (
        probed.groupBy("member_a", "member_b")
        .agg(*alias_columns(**totals))
        .where(col("shared") >= min_shared)
    )


def _class_candidates(leader_entries: DataFrame, min_shared: int) -> DataFrame:
    """Return leader pairs that may share k large groups and are not both heavy, the one with fewer large groups first."""
    is_light = ~col("is_busy")
    member = struct("crowds", "member").alias("side")
    group_hashes = (
        leader_entries.where(is_light)
        .groupBy(member)
        .agg(expr("sort_array(collect_list(xxhash64(group))) AS hashes"))
    )
    subset_masks_sql = f"filter(sequence(1, shiftleft(1, size(hashes)) - 1), bits -> bit_count(bits) = {min_shared})"
    subset_hash_sql = (
        "xxhash64(filter(hashes, (crowd, place) -> getbit(bits, place) = 1))"
    )
    subset_keys = group_hashes.selectExpr(
        "side",
        f"explode(transform({subset_masks_sql}, bits -> {subset_hash_sql})) AS venue",
    )
    group_keys = leader_entries.where("rank <= cut").select(
        member, xxhash64("group").alias("venue"), "is_busy"
    )
    left, right = (
        union_by_name([subset_keys, group_keys.where(condition).drop("is_busy")])
        for condition in (~is_light, is_light)
    )
    joined = skew_safe_join(
        left.withColumnRenamed("side", "a"),
        right.withColumnRenamed("side", "b"),
        "venue",
    )
    return joined.selectExpr(
        "least(a, b).member AS member_a", "greatest(a, b).member AS member_b"
    ).distinct()


def _measure_large_groups(
    pairs: DataFrame,
    large_group_entries: DataFrame,
    measures: Mapping[str, PairMeasure],
) -> DataFrame:
    with_a_groups = lookup(
        pairs, _alias_pair_side(large_group_entries, "a"), "member_a"
    )
    by_pair = lookup(
        with_a_groups, _alias_pair_side(large_group_entries, "b"), ["group", "member_b"]
    ).groupBy("member_a", "member_b")
    return by_pair.agg(*_sum_measures(measures))


def _with_count_measure(
    measures: Mapping[str, PairMeasure] | None,
) -> dict[str, PairMeasure]:
    return {"shared": lambda a, b: lit(1), **(measures or {})}


def find_overlaps(
    memberships: DataFrame,
    min_shared: int,
    measures: Mapping[str, PairMeasure] | None = None,
    sizes: GroupSizeThresholds = GroupSizeThresholds(),
) -> Overlaps:
    """Find all member pairs with at least ``min_shared`` groups in common. Each pair is listed once, in either order.

    ``memberships`` has one row per non-null ``group`` and ``member``. Each pair gets a count of its ``shared`` groups and
    the sum of each of ``measures`` over them. A measure receives the other columns of the two members' rows as structs.
    """
    measures = _with_count_measure(measures)
    entries = _entries(memberships, min_shared, sizes)
    pairs = _candidate_pairs(entries, min_shared, measures)
    large_group_entries = entries.where(col("is_crowd") & (col("crowds") >= min_shared))
    if large_group_entries.isEmpty():
        # limit(0) tells the optimizer that these tables are empty, so it can prune downstream work.
        pairs = _verify_candidates(pairs, entries, min_shared, measures)
        empty_entries = large_group_entries.limit(0)
        empty_pairs = (
            pairs.drop("shared_crowds").withColumn("is_busy", lit(False)).limit(0)
        )
        return Overlaps(
            pairs, equivalence_classes(empty_entries), empty_pairs, empty_entries
        )
    # Members of a heavy class must also have identical measure inputs, since measures are computed only for the leader.
    equivalence_key = struct("group", when(col("is_busy"), to_json("entry")))
    classes = materialize(
        equivalence_classes(large_group_entries.withColumn("group", equivalence_key))
    )
    leader_entries = materialize(
        lookup(
            large_group_entries, classes.where("member = leader"), "member", "left_semi"
        )
    )
    class_pairs = _measure_large_groups(
        _class_candidates(leader_entries, min_shared), leader_entries, measures
    )
    class_pairs = class_pairs.where(col("shared") >= min_shared).withColumn(
        "is_busy", lit(False)
    )
    if not leader_entries.where("is_busy").isEmpty():
        leader_overlaps = materialize(_heavy_leader_overlaps(leader_entries, measures))
        pairs = _add_leader_overlaps(pairs, classes, leader_overlaps)
        heavy_pairs = _verify_candidates(
            leader_overlaps.where("NOT is_mirror"), leader_entries, min_shared, measures
        )
        class_pairs = union_by_name(
            [
                class_pairs,
                heavy_pairs.drop("shared_crowds").withColumn("is_busy", lit(True)),
            ]
        )
    return Overlaps(
        _verify_candidates(pairs, entries, min_shared, measures),
        classes,
        materialize(class_pairs),
        large_group_entries,
    )


def frequent_pairs(
    memberships: DataFrame,
    min_shared: int,
    measures: Mapping[str, PairMeasure] | None = None,
    sizes: GroupSizeThresholds = GroupSizeThresholds(),
) -> DataFrame:
    """Expand the result of ``find_overlaps`` to one row per ``member_a, member_b`` pair."""
    pairs, classes, class_pairs, large_group_entries = find_overlaps(
        memberships, min_shared, measures, sizes
    )
    expanded = class_pairs.withColumnsRenamed(
        {"member_a": "leader_a", "member_b": "leader_b"}
    )
    for side in ("a", "b"):
        members = classes.selectExpr(
            f"leader AS leader_{side}", f"member AS member_{side}"
        )
        expanded = skew_safe_join(expanded, members, f"leader_{side}")
    unique_pairs = expanded.where("leader_a != leader_b OR member_a < member_b").drop(
        "leader_a", "leader_b"
    )
    if not class_pairs.isEmpty():
        unique_pairs = materialize(unique_pairs)
    light_pairs = unique_pairs.where("NOT is_busy").select("member_a", "member_b")
    large_group_pairs = unique_pairs.where("is_busy").drop(
        "is_busy"
    ), _measure_large_groups(
        light_pairs, large_group_entries, _with_count_measure(measures)
    )
    all_pairs = union_by_name([pairs.drop("shared_crowds"), *large_group_pairs])
    # Deduplicate: a pair that also shares a regular group appears twice, and its row from ``pairs`` has the full count.
    pair_key = least("member_a", "member_b"), greatest("member_a", "member_b")
    return (
        all_pairs.groupBy(*pair_key)
        .agg(max_by(struct(*all_pairs.columns), "shared").alias("pair"))
        .select("pair.*")
    )
