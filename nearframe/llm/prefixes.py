"""Exact prefix filtering to prune candidate pairs among many similar documents.

Pages generated from one template share many LSH buckets, but few are near duplicates. With each
shingle set sorted rarest first, two sets can only reach the similarity threshold if their first
common shingle appears early in both (Xiao et al., 2008). Only documents that share such a *prefix*
shingle need to be compared.

Shingles are grouped by the minimum hash of the documents that contain them, so shingles found in
nearly the same documents almost always form one group. A document is therefore shuffled once per
passage rather than once per shingle. A group that is still large is filtered again using shingle
frequencies within the group, for as long as that splits it effectively. No group is capped, and no
pair that reaches the threshold is missed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import add_columns
from nearframe.llm.minhash import SimilarityConfig
from nearframe.operators.skew import salted_lookup
from nearframe.session import ObservedMetrics, materialize

# Minimum size counted per document, which also bounds the number of documents in a block.
_MIN_DOCUMENT_BYTES = 2 << 10
# A group is filtered again if both join sides exceed _FEW_BLOCKS blocks and its parent group is at
# least _GOOD_SPLIT times its size.
_FEW_BLOCKS, _GOOD_SPLIT = 2, 4
_DOCUMENT_COLUMNS = ["member", "doc_id", "component_id", "bytes"]


def assign_tiles_by_prefix(
    texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Assign documents to tiles so that any two near duplicates in different components share one.

    ``texts`` must have ``doc_id``, ``component_id`` and ``text``. The result has ``tile``,
    ``doc_id`` and ``component_id``. A tile holds at most about twice ``block_bytes`` of text.
    """
    shingle_sets = materialize(
        add_columns(
            texts, similarity.shingle_hashes, "shingles array<long>"
        ).selectExpr(
            "xxhash64(doc_id, text) AS member",
            "doc_id",
            "component_id",
            f"greatest(octet_length(text), {_MIN_DOCUMENT_BYTES}L) AS bytes",
            "bigint(size(shingles)) AS size",
            "shingles",
        )
    )
    scoped_sets = shingle_sets.selectExpr(
        "*", "0L AS scope", f"{2**62}L AS scope_bytes"
    )
    tile_assignments = []
    while True:
        grouped = _assign_join_sides(
            _assign_candidate_groups(scoped_sets, similarity.percent), block_bytes
        )
        metrics = ObservedMetrics(grouped, unfinished="count_if(splits)")
        grouped = materialize(metrics.frame)
        tile_assignments.append(_assign_tiles(grouped.filter("NOT splits")))
        if not metrics.totals()["unfinished"]:
            return reduce(DataFrame.union, tile_assignments).distinct()
        to_split = grouped.filter("splits").selectExpr(
            "member", "group scope", "mass scope_bytes"
        )
        scoped_sets = materialize(shingle_sets.join(to_split.hint("merge"), "member"))


def _explode_shared_prefixes(
    scoped_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Emit one row per set and prefix shingle (``key``) shared with another set in its ``scope``.

    ``largest_partner`` is the maximum size of a matching set if this is their first common shingle.
    """
    exploded = scoped_sets.selectExpr(
        "scope", "member", "explode(shingles) AS shingle"
    ).selectExpr("scope", "member", "xxhash64(scope, shingle) AS key")
    shared_keys = exploded.groupBy("key").count().filter("count > 1")
    keys_by_frequency = F.expr(
        "sort_array(collect_list(struct(count, key))).key AS keys"
    )
    prefix_length = (
        f"int(greatest(size(keys) - ({threshold_percent} * size + 99) DIV 100 + 1, 0))"
    )
    max_match_size = f"(size(keys) - place) * {100 + threshold_percent}L DIV {threshold_percent} - size"
    return (
        salted_lookup(exploded, shared_keys, ["key"], "member")
        .groupBy("scope", "member")
        .agg(keys_by_frequency)
        .join(scoped_sets.drop("shingles").hint("merge"), ["scope", "member"])
        .selectExpr("*", f"posexplode(slice(keys, 1, {prefix_length})) AS (place, key)")
        .selectExpr("* EXCEPT (keys, place)", f"{max_match_size} AS largest_partner")
    )


def _assign_candidate_groups(
    scoped_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Emit each document once per ``group`` in which it may match one from another component."""
    prefixes = materialize(_explode_shared_prefixes(scoped_sets, threshold_percent))
    key_stats = prefixes.groupBy("key").agg(
        F.expr("min(xxhash64(scope, member)) AS group"),
        F.expr("min(size) AS smallest"),
        F.expr("max(largest_partner) AS largest"),
        F.expr("min(component_id) < max(component_id) AS is_open"),
    )
    return materialize(
        salted_lookup(
            prefixes,
            key_stats.filter("is_open AND smallest <= largest"),
            ["key"],
            "member",
        )
        .filter("smallest <= largest_partner AND size <= largest")
        .groupBy("group", "scope_bytes", *_DOCUMENT_COLUMNS)
        .agg(F.expr("max(largest_partner >= size) AS may_be_smaller"))
    )


def _assign_join_sides(memberships: DataFrame, block_bytes: int) -> DataFrame:
    """Assign group members to one or both sides of a self-join, and count the blocks on each side.

    The sides are flagged by ``is_host`` and ``is_guest``, and every candidate pair spans both.
    Members of the group's largest component by bytes are on the host side only. All others are on
    the guest side, and also on the host side if they can be the smaller set of a pair.
    """
    component_sizes = memberships.groupBy("group", "component_id").agg(
        F.expr("sum(bytes) AS mass"),
        F.expr("sum(IF(may_be_smaller, 0, bytes)) AS only_larger"),
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.expr("max(struct(mass, component_id, only_larger)) AS main"),
        F.expr("sum(mass) AS mass"),
        F.expr("sum(only_larger) AS only_larger"),
    )
    is_large = f"least(host_blocks, guest_blocks) > {_FEW_BLOCKS}"
    multi_component_groups = group_stats.filter("mass > main.mass")
    return salted_lookup(
        memberships, multi_component_groups, ["group"], "member"
    ).selectExpr(
        "*",
        "component_id != main.component_id AS is_guest",
        "may_be_smaller OR NOT is_guest AS is_host",
        f"(mass - only_larger + main.only_larger - 1) DIV {block_bytes} + 1 AS host_blocks",
        f"(mass - main.mass - 1) DIV {block_bytes} + 1 AS guest_blocks",
        f"{is_large} AND {_GOOD_SPLIT} * mass <= scope_bytes AS splits",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Cross each group's host-side blocks with its guest-side blocks, one ``tile`` per pair."""

    def replicate_side(side: str, other_side: str) -> DataFrame:
        block_expr = f"pmod(xxhash64(member), {side}_blocks) AS {side}_block"
        other_blocks_expr = (
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        replicated = members.filter(f"is_{side}").selectExpr(
            "*", block_expr, other_blocks_expr
        )
        tile_expr = "xxhash64(group, host_block, guest_block) AS tile"
        return replicated.selectExpr(tile_expr, "doc_id", "component_id")

    return replicate_side("host", "guest").union(replicate_side("guest", "host"))
