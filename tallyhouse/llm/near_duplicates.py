"""Near-duplicate detection by sketching, LSH banding, exact verification and connected components.

Documents with identical shingle sets are deduplicated before banding. To avoid generating all pairs
in a bucket, members are first compared only with the bucket leader, which connects a cluster of
near-duplicates in linear time. Buckets that still span several components are searched in rounds:
members outside the largest component are compared with a growing sample of the bucket until they
are merged or have been compared with every member. Exact bounds prune most of these comparisons.
Candidates are never capped, so two documents that share a bucket and meet the similarity threshold
always end up in the same component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_chunks, to_utf8_bytes
from tallyhouse.llm.columns import row_as_struct
from tallyhouse.llm.sketching import (
    PARITY_WORDS,
    Sketcher,
    count_shared_shingles,
    sketch_documents,
)
from tallyhouse.operators.components import connected_components, extend_components
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.sources.scratch import materialize_lookup, spill

_MEMBER_COLUMNS = ("bucket", "doc_id", "n_shingles")
_TILE_KEY = ["bucket", "row", "column"]
_BLOCK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if the Jaccard similarity of their shingle sets is at least `percent` / 100.
    `growth` is the factor by which the sample of bucket members grows each round. It affects only
    performance, not the result.
    """

    sketcher: Sketcher = Sketcher()
    percent: int = 80
    growth: int = 64

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.growth < 2:
            raise ValueError("percent must be from 1 to 100, and growth 2 or more")

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        left = self.sketcher.shingles(left_text)
        right = self.sketcher.shingles(right_text)
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def is_possible(self, left: Column, right: Column) -> Column:
        """Return false only if shingle counts or parity bits prove a pair is below the threshold."""
        parity_xor = (
            left["parity"][i].bitwiseXOR(right["parity"][i])
            for i in range(PARITY_WORDS)
        )
        sizes = left["n_shingles"], right["n_shingles"]
        min_difference = F.greatest(
            F.abs(sizes[0] - sizes[1]), sum(map(F.bit_count, parity_xor))
        )
        return (100 + self.percent) * min_difference <= (100 - self.percent) * (
            sizes[0] + sizes[1]
        )


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest reachable id) and `kept` for each row.

    Null or blank texts have no shingles and never match. Rows that share a doc_id are treated as
    one document and get the same component. Rows with a null doc_id never match; they are kept
    with a null component_id. `docs` is scanned twice.
    """
    sketches = spill(sketch_documents(docs, config.sketcher))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    min_doc_id = F.min("doc_id").alias("first")
    copy_count = F.count("*").alias("copies")
    digest_groups = (
        sketches.filter(is_eligible).groupBy("digest").agg(min_doc_id, copy_count)
    )
    duplicate_groups = SkewJoinTable(
        digest_groups.filter(F.col("copies") > 1), "digest", load="copies"
    )
    joined_sketches = duplicate_groups.join_to(
        sketches.filter(is_eligible), "doc_id", "left"
    )
    is_duplicate = F.coalesce(F.col("doc_id") != F.col("first"), F.lit(False))
    duplicate_edges = (
        joined_sketches.filter(is_duplicate)
        .select("doc_id", "first")
        .toDF("src", "dst")
    )

    lsh_components = _LshBucketSearch(
        docs, joined_sketches.filter(~is_duplicate), config
    ).components()
    members = spill(extend_components(lsh_components, duplicate_edges))
    min_node = F.min("node").alias("smallest")
    size = F.count("*").alias("size")
    components = SkewJoinTable(
        members.groupBy("component").agg(min_node, size), "component", "size"
    )
    members = components.join_to(members, "node").select(
        F.col("node").alias("doc_id"), "smallest"
    )
    return sketches.join(materialize_lookup(members), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, preserving all columns.

    If several rows share a retained doc_id, one whose text sorts first is kept. Rows with a null
    doc_id are always kept.
    """
    assignments = near_duplicate_components(docs, config).dropna()
    row_counts = assignments.groupBy("doc_id", "kept").count()
    duplicate_ids = SkewJoinTable(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1)), "doc_id", "count"
    )
    rows = duplicate_ids.join_to(
        docs.select("doc_id", row_as_struct(docs)), "row.text", "left"
    )
    deduplicated = rows.filter(F.col("kept").isNull()).select("row")
    if not duplicate_ids.rows.filter("kept").isEmpty():
        canonical_row = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
        deduplicated = deduplicated.union(
            rows.filter("kept").groupBy("doc_id").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


class _LshBucketSearch:
    """Finds enough verified edges to connect all similar documents that share an LSH bucket."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, config: SimilarityConfig):
        self._similarity = config
        banded = sketches.select(
            "doc_id", "n_shingles", F.explode("bands").alias("bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("leader")
        )
        shared_buckets = SkewJoinTable(
            buckets.filter(F.col("size") > 1), "bucket", load="size"
        )
        self._members = spill(shared_buckets.join_to(banded, "doc_id").distinct())

        # Materialize only documents that share a bucket, so no other texts are shuffled.
        candidate_ids = materialize_lookup(self._members.select("doc_id").distinct())
        signature = F.struct("n_shingles", "parity").alias("outline")
        signatures = sketches.join(candidate_ids, "doc_id", "semi").select(
            "doc_id", signature
        )
        self._outlines = spill(signatures.distinct())
        self._texts = spill(
            docs.select("doc_id", "text")
            .join(candidate_ids, "doc_id", "semi")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each matched document as `node`, with its representative doc_id as `component`."""
        growth_factor = self._similarity.growth
        non_leaders = self._members.filter(F.col("doc_id") != F.col("leader"))
        checked_pairs = self._verified(
            non_leaders.select("doc_id", F.col("leader").alias("partner"))
        )
        components = materialize_lookup(
            connected_components(_verified_edges(checked_pairs))
        )
        pending = non_leaders.filter(F.col("size") > 2)
        sample_size = 1
        while True:
            members = self._unsettled(pending.select(*_MEMBER_COLUMNS), components)
            if members is not None and sample_size == growth_factor:
                members = self._unsettled(self._without_loners(members), components)
            if members is None:
                return components
            sample_size *= growth_factor
            candidates = self._trials(members, sample_size).join(
                checked_pairs, ["doc_id", "partner"], "anti"
            )
            results = self._verified(candidates)
            if not _verified_edges(results).isEmpty():
                components = materialize_lookup(
                    extend_components(components, _verified_edges(results))
                )
            checked_pairs = checked_pairs.union(results)
            pending = members.filter(F.col("size") > sample_size)

    @staticmethod
    def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame | None:
        """Return the members of buckets that span multiple components, or None if there are none.

        Adds each member's `component` and its bucket's statistics: member count (`size`), largest
        component (`main`), number of members outside that component (`outsiders`) and minimum
        shingle count (`fewest`).
        """
        if members.isEmpty():
            return None
        members = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        component_stats = members.groupBy("bucket", "component").agg(
            F.count("*").alias("count"), F.min("n_shingles").alias("fewest")
        )
        largest = F.max(F.struct("count", "component"))
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("count").alias("size"),
            largest["component"].alias("main"),
            (F.sum("count") - largest["count"]).alias("outsiders"),
            F.min("fewest").alias("fewest"),
            F.count("*").alias("parts"),
        )
        unresolved = SkewJoinTable(
            bucket_stats.filter(F.col("parts") > 1).drop("parts"), "bucket", load="size"
        )
        return (
            spill(unresolved.join_to(members, "doc_id")) if unresolved.count else None
        )

    def _trials(self, members: DataFrame, sample_size: int) -> DataFrame:
        """Pair members outside a bucket's largest component with about `sample_size` bucket members.

        Either side may be very large, so both are split into blocks and each pair of blocks (a
        tile) gets its own join key.
        """
        members = members.join(self._outlines, "doc_id")
        num_blocks = {
            "row": F.ceil(F.col("outsiders") / _BLOCK),
            "column": F.ceil(F.least("size", F.lit(sample_size)) / _BLOCK),
        }

        def assign_tiles(
            df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            block_id = F.pmod(
                F.xxhash64("doc_id", F.lit(hash_axis)), num_blocks[hash_axis]
            )
            replica_ids = F.explode(
                F.sequence(F.lit(0), num_blocks[replicate_axis] - 1)
            )
            return df.withColumn(hash_axis, block_id).withColumn(
                replicate_axis, replica_ids
            )

        hash_fraction = F.pmod(F.xxhash64("doc_id"), 1 << 40) / (1 << 40)
        sampled = assign_tiles(
            members.filter(hash_fraction * F.col("size") < sample_size), "column", "row"
        )
        sampled = sampled.select(
            *_TILE_KEY, F.struct("doc_id", "component", "outline").alias("other")
        )
        unmerged = members.filter(F.col("component") != F.col("main"))
        # If the whole bucket is sampled, pairs outside the largest component would appear twice.
        is_canonical_pair = (
            (F.col("size") > sample_size)
            | (F.col("other.component") == F.col("main"))
            | (F.col("other.doc_id") < F.col("doc_id"))
        )
        return (
            assign_tiles(unmerged, "row", "column")
            .join(sampled, _TILE_KEY)
            .filter(
                (F.col("component") != F.col("other.component")) & is_canonical_pair
            )
            .filter(
                self._similarity.is_possible(F.col("outline"), F.col("other.outline"))
            )
            .select("doc_id", F.col("other.doc_id").alias("partner"))
            .distinct()
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Drop members that share too few shingles with all other members to match in their bucket.

        Runs in linear time and prunes large buckets of dissimilar texts that share a passage, as
        well as heavily edited variants among near-duplicates.
        """
        percent = self._similarity.percent
        n_shared = F.col("shared")
        n_shingles = F.col("n_shingles")
        member_ids = materialize_lookup(members.select("doc_id").distinct())
        texts = self._texts.join(member_ids, "doc_id", "semi")
        shared_counts = materialize_lookup(
            count_shared_shingles(texts, self._similarity.sketcher)
        )
        can_match = 100 * n_shared >= percent * (
            n_shingles + F.greatest(F.col("fewest") - n_shared, F.lit(0))
        )
        return (
            members.join(shared_counts, "doc_id")
            .filter(can_match)
            .select(*_MEMBER_COLUMNS)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify the distinct pairs that pass the similarity bounds; return (doc_id, partner, linked)."""
        config = self._similarity

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, ["text", "other"]):
                is_match = map(
                    config.holds,
                    to_utf8_bytes(chunk["text"]),
                    to_utf8_bytes(chunk["other"]),
                )
                yield chunk.select(["doc_id", "partner"]).append_column(
                    "linked", list(is_match)
                )

        signature_pairs = _join_pair_documents(
            spill(pairs.distinct()), self._outlines, "outline"
        )
        candidates = signature_pairs.filter(
            config.is_possible(F.col("outline"), F.col("other"))
        )
        text_pairs = _join_pair_documents(
            spill(candidates.select("doc_id", "partner")), self._texts, "text"
        )
        return spill(
            text_pairs.mapInArrow(
                verify_pairs, "doc_id long, partner long, linked boolean"
            )
        )


def _join_pair_documents(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Join `column` onto both sides of each pair, aliasing the partner's value as `other`."""
    partner_values = docs.select(
        F.col("doc_id").alias("partner"), F.col(column).alias("other")
    )
    partner_counts = pairs.groupBy("partner").count()
    partners = SkewJoinTable(
        partner_counts.join(partner_values, "partner"), "partner", load="count"
    )
    joined = partners.join_to(pairs.join(docs, "doc_id"), "doc_id")
    return joined.select("doc_id", "partner", column, "other")


def _verified_edges(checked_pairs: DataFrame) -> DataFrame:
    return checked_pairs.filter("linked").select("doc_id", "partner").toDF("src", "dst")
