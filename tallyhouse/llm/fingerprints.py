"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (`k` consecutive code points) is an anchor if its smallest s-mer is at the first or last
position. Selection depends only on the k-mer and not on its context, so a passage has the same
anchors wherever it occurs, and every window of `2k - s - 1` code points contains at least one.

A fingerprint encodes the anchors in text order, each as six base64 digits: one for the offset from
the previous anchor and five for its hash. Positions can therefore be matched without the texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import iter_chunks, to_code_points, mix32, to_strings

_BASE64_ALPHABET = np.frombuffer(
    f"{ascii_uppercase}{ascii_lowercase}0123456789+/".encode(), np.uint8
)
_HASH_SHIFTS = np.array([24, 18, 12, 6, 0], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGES_SCHEMA = "array<struct<start: bigint, other_start: bigint, length: bigint>>"


@dataclass(frozen=True)
class Anchors:
    """The anchors of one text, as ascending code point offsets and 30-bit hashes."""

    positions: np.ndarray
    hashes: np.ndarray

    def fingerprint(self) -> str:
        digits = np.empty((len(self.hashes), 6), np.uint8)
        digits[:, 0] = np.ediff1d(self.positions, to_begin=self.positions[0])
        digits[:, 1:] = self.hashes[:, None] >> _HASH_SHIFTS & 63
        return _BASE64_ALPHABET.take(digits).tobytes().decode()

    @classmethod
    def parse(cls, fingerprint: str) -> "Anchors":
        decode_table = np.zeros(256, np.uint32)
        decode_table[_BASE64_ALPHABET] = range(64)
        digits = decode_table[np.frombuffer(fingerprint.encode(), np.uint8)].reshape(
            -1, 6
        )
        hashes = (digits[:, 1:] << _HASH_SHIFTS).sum(axis=1, dtype=np.uint32)
        return cls(digits[:, 0].cumsum(dtype=np.int64), hashes)


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. About `2 / (k - s + 1)` of all positions are anchors."""

    k: int = 32
    s: int = 6

    def __post_init__(self):
        if not (self.s > 0 and 0 < self.k - self.s < 64):
            raise ValueError("s must be positive, and k larger than s by 1 to 63")

    def anchors(self, texts: Sequence[str]) -> list[Anchors]:
        """Return each text's anchors. A text too short to have any is hashed as a single anchor."""
        code_points, offsets = to_code_points(texts)
        positions, hashes = self._closed_syncmers(code_points)
        slice_starts = np.searchsorted(positions, offsets[:-1])
        slice_ends = np.searchsorted(positions, offsets[1:] - self.k, side="right")
        return [
            (
                Anchors(positions[start:end] - offset, hashes[start:end])
                if start < end
                else Anchors(
                    np.int64([0]),
                    np.uint32([xxhash.xxh32_intdigest(text.encode()) >> 2]),
                )
            )
            for text, offset, start, end in zip(
                texts, offsets[:-1], slice_starts, slice_ends, strict=True
            )
        ]

    def match(
        self, anchors: Anchors, other: Anchors
    ) -> tuple[float, list[tuple[int, int, int]]]:
        """Return the Jaccard similarity of two anchor sets and the passages their texts share.

        A passage (start, other_start, length) is a chain of overlapping anchors that are all
        shifted by the same offset. A repeated anchor is matched to its first occurrence in `other`.
        """
        other_hashes, first_seen = np.unique(other.hashes, return_index=True)
        indices = np.searchsorted(other_hashes, anchors.hashes) % len(other_hashes)
        is_match = other_hashes[indices] == anchors.hashes
        if not is_match.any():
            return 0.0, []
        num_shared = _distinct_count(anchors.hashes[is_match])
        similarity = num_shared / (
            _distinct_count(anchors.hashes) + len(other_hashes) - num_shared
        )

        starts = anchors.positions[is_match]
        other_starts = other.positions[first_seen[indices[is_match]]]
        is_boundary = (np.diff(starts) > self.k) | (np.diff(starts - other_starts) != 0)
        first_idx = np.flatnonzero(np.concatenate([[True], is_boundary]))
        last_idx = np.flatnonzero(np.concatenate([is_boundary, [True]]))
        passages = (
            starts[first_idx],
            other_starts[first_idx],
            starts[last_idx] - starts[first_idx] + self.k,
        )
        return similarity, list(
            zip(*(column.tolist() for column in passages), strict=True)
        )

    def _closed_syncmers(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        k, s = self.k, self.s
        if len(code_points) < k:
            return np.int64([]), np.uint32([])
        num_smers = len(code_points) - s + 1
        smer_hashes = code_points[:num_smers].copy()
        for offset in range(1, s):
            smer_hashes *= _HASH_MULTIPLIER
            smer_hashes += code_points[offset : offset + num_smers]
        smer_hashes = mix32(smer_hashes)

        window_min = _sliding_minimum(smer_hashes, k - s + 1)
        positions = np.flatnonzero(
            np.minimum(smer_hashes[: s - k], smer_hashes[k - s :]) == window_min
        )
        hashes = smer_hashes[positions + (k - s)]
        for offset in range(0, k - s, s):
            hashes = hashes * _HASH_MULTIPLIER + smer_hashes[positions + offset]
        return positions, mix32(hashes) >> 2


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return doc_id, n_chars and the full-text fingerprint for each row, including duplicates.

    Null text is treated as empty. Identical texts have identical fingerprints. Requires no shuffle.
    """
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    docs_with_length = docs.select("doc_id", "text", n_chars.alias("n_chars"))
    return compare_texts(docs_with_length, {}, ["doc_id", "n_chars"], config)


def compare_texts(
    df: DataFrame,
    other_columns: Mapping[str, str],
    keep_columns: Sequence[str] = ("doc_id",),
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Compare each row's `text` with other text columns in that row, such as later revisions.

    `other_columns` maps an output name to each column. The result has `keep_columns`, `fingerprint`
    and, for each name, `<name>_fingerprint`, the similarity `near_<name>` from 0 to 1, and the
    shared `<name>_passages` in code points. Null texts are treated as empty; identical texts have
    similarity 1. Texts too short for an anchor only match in full.
    """
    added_fields = ["fingerprint string"]
    for name in other_columns:
        added_fields += [
            f"{name}_fingerprint string, near_{name} double, {name}_passages {_PASSAGES_SCHEMA}"
        ]
    passthrough_schema = df.select(*keep_columns).schema.toNullable()
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(", ".join(added_fields))]
    )
    arrow_schema = to_arrow_schema(schema)
    text_columns = ["text", *other_columns.values()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, text_columns):
            texts = to_strings(chunk["text"])
            anchors = config.anchors(texts)
            columns = [
                *(chunk[name] for name in keep_columns),
                [a.fingerprint() for a in anchors],
            ]
            for column in other_columns.values():
                other_anchors = config.anchors(to_strings(chunk[column]))
                similarities, passages = zip(
                    *map(config.match, anchors, other_anchors), strict=True
                )
                passages = list(map(_clip_passages, texts, passages))
                columns += [
                    [a.fingerprint() for a in other_anchors],
                    list(similarities),
                    passages,
                ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.select(*dict.fromkeys([*keep_columns, *text_columns])).mapInArrow(
        compare, schema
    )


def match_fingerprints(
    left: Column, right: Column, config: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return the Jaccard similarity (`likeness`) and shared `passages` of two stored fingerprints.

    Null if either is null. Identical texts too short for an anchor yield one passage of length `k`.
    """
    return_type = StructType.fromDDL(f"likeness double, passages {_PASSAGES_SCHEMA}")
    arrow_type = pa.struct(to_arrow_schema(return_type))

    @F.arrow_udf(return_type)
    def match(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        matches = (
            config.match(*map(Anchors.parse, pair)) if all(pair) else None
            for pair in pairs
        )
        return pa.array(matches, arrow_type)

    return match(left, right)


def _clip_passages(
    text: str, passages: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    return [
        (start, other_start, min(length, len(text) - start))
        for start, other_start, length in passages
    ]


def _distinct_count(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
