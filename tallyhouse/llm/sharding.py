"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). In each pass, a document proposes a move to the shard with
most of its neighbours, and quotas admit the highest-gain moves without exceeding shard capacity.
Only linked documents take part; unlinked documents fill the remaining capacity at the end.
Every pass that moves a document reduces the edge cut, so the algorithm terminates.
"""

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import row_as_struct
from tallyhouse.operators.hot_keys import SkewJoinTable, with_exclusive_prefix_sum
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.scratch import materialize_lookup, spill

# Move counts are collected per shard pair and gain bucket, so the shard count bounds their number.
MAX_SHARDS = 512

_MOVE_KEY = ["shard", "target", "grade"]


def link_exact_duplicates(docs: DataFrame, column: str) -> DataFrame:
    """Return links (src, dst) from each document to the first with the same non-null `column`.

    A group of n documents produces n - 1 links rather than all pairs.
    """
    members = docs.select(
        F.col("doc_id").alias("src"), docs[column].alias("value")
    ).dropna()
    groups = members.groupBy("value").agg(
        F.min("src").alias("dst"), F.count("*").alias("members")
    )
    duplicates = SkewJoinTable(
        groups.filter(F.col("members") > 1), "value", load="members"
    )
    return (
        duplicates.join_to(members, "src")
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, passes: int | None = None
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it to each row of `docs`.

    Existing columns with those names are overwritten. Shard row counts always differ by at most
    one. Subject to that constraint, documents move until no move to a shard with free capacity
    reduces the edge cut of the undirected `links` (src, dst), or for at most `passes` passes if
    set. A group larger than a shard is split.

    Only `doc_id` is used, but all columns are shuffled and `docs` is scanned more than once. Every
    row gets its own slot. Rows with a null or duplicate doc_id are treated as unlinked, and links
    to null, duplicate or unknown ids are ignored. Ties are broken deterministically by hash.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    rows = docs.select(row_as_struct(docs), F.col("doc_id").alias("node"))
    capacities = _split_evenly(rows.count(), num_shards)

    edges = spill(_build_symmetric_edges(rows.select("node"), links))
    labels = SkewJoinTable(_initialise_labels(edges, num_shards), "node", load="degree")
    free_slots = [
        a - b
        for a, b in zip(
            capacities, _split_evenly(labels.count, num_shards), strict=True
        )
    ]

    for pass_index in itertools.islice(itertools.count(), passes):
        # A node may be blocked by a neighbour whose own target shard is full. Before stopping,
        # retry with the targets restricted to shards that have free capacity.
        available_shards = tuple(
            shard for shard in range(num_shards) if free_slots[shard]
        )
        for targets in dict.fromkeys([tuple(range(num_shards)), available_shards]):
            moves = spill(_propose_moves(edges, labels, targets, pass_index))
            move_counts = {
                tuple(key): n for *key, n in moves.groupBy(*_MOVE_KEY).count().collect()
            }
            quotas, free_slots = allocate_move_quotas(move_counts, free_slots)
            if quotas or not move_counts:
                break
        if not quotas:
            break
        labels = _apply_moves(
            labels,
            moves if quotas == move_counts else _filter_moves_by_quota(moves, quotas),
        )

    assigned = _assign_remaining_rows(
        rows.join(materialize_lookup(labels.rows.drop("degree")), "node", "left"),
        free_slots,
    )
    ranked = _rank_by_hash(spill(assigned), ["shard"], "slot")
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("rank"))
    )
    return ranked.select(row.alias("row")).select("row.*")


def allocate_move_quotas(
    move_counts: Mapping[tuple[int, int, int], int], free_slots: Sequence[int]
) -> tuple[dict[tuple[int, int, int], int], list[int]]:
    """Return the move quota per (shard, target, grade) and each shard's remaining capacity.

    Opposite moves between two shards cancel out and are granted as swaps. Additional moves require
    free capacity in the target shard. Higher gain buckets (`grade`) take priority.
    """
    pair_counts = Counter()
    for (shard, target, _), count in move_counts.items():
        pair_counts[shard, target] += count
    swaps = {
        (a, b): min(count, pair_counts[b, a]) for (a, b), count in pair_counts.items()
    }
    quotas, free_slots = {}, list(free_slots)
    for key in sorted(move_counts, key=lambda key: (-key[2], key)):
        shard, target, _ = key
        num_swapped = min(move_counts[key], swaps[shard, target])
        num_unpaired = min(move_counts[key] - num_swapped, free_slots[target])
        swaps[shard, target] -= num_swapped
        free_slots[target] -= num_unpaired
        free_slots[shard] += num_unpaired
        if num_swapped + num_unpaired:
            quotas[key] = num_swapped + num_unpaired
    return quotas, free_slots


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _rank_by_hash(df: DataFrame, group_cols: Sequence[str], salt: str) -> DataFrame:
    """Add a zero-based `rank` within each group, ordered by a salted hash of `node`."""
    keyed = df.withColumn("order", F.xxhash64(F.lit(salt), "node"))
    return with_exclusive_prefix_sum(keyed, group_cols, "order", F.lit(1), "rank").drop(
        "order"
    )


def _build_symmetric_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (node, neighbour) edges in both directions for links whose ids occur exactly once."""
    endpoints = [F.col("src"), F.col("dst")]
    directions = (
        F.struct(a.alias("node"), b.alias("neighbour"))
        for a, b in (endpoints, endpoints[::-1])
    )
    edges = spill(
        links.filter(endpoints[0] != endpoints[1])
        .select(F.inline(F.array(*directions)))
        .distinct()
    )
    unique_nodes = nodes.groupBy("node").count().filter(F.col("count") == 1)
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    invalid_nodes = SkewJoinTable(
        degrees.join(unique_nodes, "node", "anti"), "node", load="degree"
    )
    if not invalid_nodes.count:
        return edges
    for _ in endpoints:
        valid_edges = invalid_nodes.join_to(edges, "neighbour", "left").filter(
            F.col("degree").isNull()
        )
        edges = _reverse_edges(valid_edges.drop("degree"))
    return edges


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"node": F.col("neighbour"), "neighbour": F.col("node")})


def _initialise_labels(edges: DataFrame, num_shards: int) -> DataFrame:
    """Return balanced (node, degree, shard) labels, placing nodes next to their lowest neighbour.

    If a small group started out scattered, it could get stuck in a local optimum with some members
    in a shard filled by a large group: the rest cannot move in, and none gains by moving out.
    """
    anchor = F.min(F.least("node", "neighbour")).alias("anchor")
    nodes = spill(edges.groupBy("node").agg(F.count("*").alias("degree"), anchor))
    groups = nodes.groupBy("anchor").count().withColumn("order", F.xxhash64("anchor"))
    offsets = with_exclusive_prefix_sum(
        groups, [], "order", F.col("count"), "offset"
    ).drop("order")
    members = _rank_by_hash(nodes, ["anchor"], "start")
    with_offsets = SkewJoinTable(offsets, "anchor", load="count").join_to(
        members, "node"
    )
    shard = _shard_for_position(
        F.col("offset") + F.col("rank"), _split_evenly(nodes.count(), num_shards)
    )
    return with_offsets.select("node", "degree", shard.alias("shard"))


def _propose_moves(
    edges: DataFrame, labels: SkewJoinTable, targets: Sequence[int], pass_index: int
) -> DataFrame:
    """Propose node moves to the shards in `targets` for one pass. `grade` is floor(log2(gain))."""
    neighbour_labels = _reverse_edges(labels.join_to(edges, "neighbour"))
    votes = neighbour_labels.groupBy("node", F.col("shard").alias("target")).count()
    best = F.max(F.struct("count", F.xxhash64("target", F.lit(pass_index)), "target"))
    internal_degree = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    is_eligible = F.col("target").isin(list(targets)) | (
        F.col("target") == F.col("shard")
    )
    candidates = (
        votes.join(labels.rows, "node")
        .filter(is_eligible)
        .groupBy("node", "shard", "degree")
    )
    candidates = candidates.agg(
        best["target"].alias("target"), (best["count"] - internal_degree).alias("gain")
    )
    proposals = SkewJoinTable(
        candidates.filter(F.col("gain") > 0), "node", load="degree"
    )

    # A node gains nothing by joining a neighbour that leaves in the same pass. If one neighbour
    # targets the shard that the other proposes to leave, drop the lower-priority move.
    def get_priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(pass_index))

    lower_priority = proposals.join_to(
        edges.filter(get_priority("node") > get_priority("neighbour")), "neighbour"
    )
    blocked_targets = (
        lower_priority.select("neighbour", "shard").toDF("node", "target").distinct()
    )
    blocked_sources = (
        lower_priority.select("neighbour", "target").toDF("node", "shard").distinct()
    )
    moves = proposals.rows.join(blocked_targets, ["node", "target"], "anti")
    moves = moves.join(blocked_sources, ["node", "shard"], "anti")
    return moves.select(
        "node", "shard", "target", F.log2("gain").cast("int").alias("grade")
    )


def _filter_moves_by_quota(moves: DataFrame, quotas: Mapping[tuple, int]) -> DataFrame:
    schema = StructType.fromDDL("shard int, target int, grade int, quota long")
    records = [
        dict(zip(schema.names, (*key, n), strict=True)) for key, n in quotas.items()
    ]
    quota_lookup = F.broadcast(create_local_df(moves.sparkSession, records, schema))
    ranked = _rank_by_hash(moves, _MOVE_KEY, "queue").join(quota_lookup, _MOVE_KEY)
    return ranked.filter(F.col("rank") < F.col("quota"))


def _apply_moves(labels: SkewJoinTable, moves: DataFrame) -> SkewJoinTable:
    updated = labels.rows.join(moves.select("node", "target"), "node", "left")
    updated = updated.select(
        "node", "degree", F.coalesce("target", "shard").alias("shard")
    )
    return SkewJoinTable(updated, "node", load="degree")


def _shard_for_position(position: Column, sizes: Sequence[int]) -> Column:
    """Return the shard containing `position`, treating shards as consecutive ranges of `sizes`."""
    upper_bounds = F.array(
        *(F.lit(end).cast("long") for end in itertools.accumulate(sizes))
    )
    return F.size(F.filter(upper_bounds, lambda end: end <= position))


def _assign_remaining_rows(df: DataFrame, free_slots: Sequence[int]) -> DataFrame:
    """Distribute unassigned rows across the shards' remaining capacity."""
    unassigned = _rank_by_hash(df.filter(F.col("shard").isNull()), [], "fill")
    assigned = unassigned.withColumn(
        "shard", _shard_for_position(F.col("rank"), free_slots)
    ).drop("rank")
    return df.filter(F.col("shard").isNotNull()).unionByName(assigned)
