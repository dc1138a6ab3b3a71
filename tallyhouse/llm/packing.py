"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import row_as_struct
from tallyhouse.llm.packing_plan import Layout, plan_packing
from tallyhouse.operators.hot_keys import with_exclusive_prefix_sum
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.scratch import spill

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, pieces long, base long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_size_classes: int = 256,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Existing columns with these names are overwritten, and all others are preserved. `pieces` must
    have doc_id, piece and a `length` from 1 to `capacity`; any other length raises ValueError.
    Every row, including duplicates, gets its own slot, and sequences have no gaps.

    Packing is planned globally from the length histogram, which has at most `capacity` rows.
    Lengths above `small_fraction` of the capacity are rounded to `num_size_classes` sizes; more
    classes waste less space on rounding. Each piece's slot is then determined by its rank, in hash
    order, among pieces of the same length.
    """
    sort_key = F.xxhash64("doc_id", "piece").alias("order")
    rows = spill(pieces.select(row_as_struct(pieces), "length", sort_key))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_packing(histogram, capacity, num_size_classes, small_fraction)
    slot_ranges = create_local_df(
        pieces.sparkSession,
        list(_iter_slot_ranges(layouts)),
        StructType.fromDDL(_SLOT_SCHEMA),
    )

    ranked = with_exclusive_prefix_sum(rows, ["length"], "order", F.lit(1), "rank")
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("pieces")
    )
    offset = F.col("base") + slot_index % F.col("pieces") * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(slot_ranges), "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its sequence_id, unpadded token `ids` and `pieces`.

    The pieces (offset, length, doc_id, piece) are sorted by offset and mark attention boundaries.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _iter_slot_ranges(layouts: Iterable[Layout]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each part of each layout."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        base_offset = 0
        for length, num_pieces in layout.parts:
            end_rank = next_rank[length] + num_pieces * layout.count
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": end_rank,
                "first_sequence": first_sequence,
                "pieces": num_pieces,
                "base": base_offset,
            }
            next_rank[length] = end_rank
            base_offset += length * num_pieces
        first_sequence += layout.count
