"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint, materialize_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node connected by undirected edges (src, dst) to its component's representative.

    In each pass every node merges into whichever of itself and its neighbours has the smallest
    hash, which shrinks the graph by a constant factor. The number of passes is thus logarithmic in
    the size of the largest component, even for one long chain, and is not capped. The first pass
    compares node IDs instead, which immediately resolves any star centred on its smallest node.
    """
    edges = checkpoint(_both_ways(input_edges))
    mappings: list[DataFrame] = []
    for seed in count():
        mapping = materialize_lookup(_merge_targets(edges, seed))
        mappings.append(mapping)
        edges = checkpoint(
            _both_ways(_relabel(_relabel(edges, mapping, "src"), mapping, "dst"))
        )
        if edges.isEmpty():
            break

    components, *later_mappings = mappings
    for mapping in later_mappings:
        components = _relabel(components, mapping, "component")
    return components


def extend_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update stored `components`, contracting only the graph of `new_edges`."""
    mapping = connected_components(
        _relabel(_relabel(new_edges, components, "src"), components, "dst")
    )
    mapping = materialize_lookup(mapping)
    return _relabel(components, mapping, "component").union(mapping).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    without_self_loops = edges.filter(F.col("src") != F.col("dst"))
    return without_self_loops.select(F.inline(F.array(forward, backward))).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("to")
    )
    representative = (
        F.min_by("to", F.xxhash64(F.lit(seed), "to")) if seed else F.min("to")
    )
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel(df: DataFrame, mapping: DataFrame, col_name: str) -> DataFrame:
    """Replace each node in `col_name` with its component, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(col_name), F.col("component").alias("_into")
    )
    joined = df.join(lookup, col_name, "left")
    return joined.withColumn(col_name, F.coalesce("_into", col_name)).select(
        *df.columns
    )
