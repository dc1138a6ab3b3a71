"""Fast similarity sketches of word shingles (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. In each of the first t rounds, every shingle is hashed into a bin; in round
t + j, all shingles go to bin j. Each bin keeps the minimum value from the earliest round that hits
it, so all bins are eventually filled, within one or two rounds for a long text. Two sketches match
in a bin with probability equal to the Jaccard similarity. The estimate has concentration bounds
like those of independent MinHash values, but costs about one hash per shingle instead of t.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunks,
    limit_arrow_batch_size,
    mix64,
    to_utf8_bytes,
)
from tallyhouse.sources.scratch import spill

PARITY_WORDS = 16

_SEED_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = 52
_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, parity array<long>"
)


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches from `width`-word shingles, with `bands` LSH bands of `rows` bins each.

    Two texts with Jaccard similarity J share a band with probability about 1 - (1 - J^rows)^bands.
    With the defaults, the false negative rate at J = 0.8 is three pairs per million.
    """

    width: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if min(self.width, self.bands, self.rows) < 1 or self.bands * self.rows >= 2048:
            raise ValueError(
                "width, bands and rows must be positive, with fewer than 2048 bins"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return distinct ASCII-lowercased shingles. Fewer than `width` words form one shingle."""
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(self.width, len(words))))
        return set(zip(*shifted, strict=False))

    def hashed_shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes for each text."""
        padding = [b""] * (self.width - 1)
        words, spans = [], []
        for text in texts:
            doc_words = text.lower().split()
            spans.append(
                (len(words), max(len(doc_words) - len(padding), bool(doc_words)))
            )
            words += doc_words + padding
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = words[len(padding) :]
        for offset in reversed(range(len(padding))):
            hashes = mix64(hashes) + words[offset : offset + len(hashes)]
        return [_distinct(hashes[start : start + count]) for start, count in spans]

    def sketch(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of bins per set of hashes. Only an empty set leaves its bins empty."""
        n_bins = self.bands * self.rows
        bins = np.full((len(shingle_sets), n_bins), _EMPTY_BIN)
        shingles, set_ids = _flatten_sets(shingle_sets)
        n_rounds = 0
        while len(shingles):
            # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
            rounds = np.arange(
                n_rounds, min(2 * n_rounds + 1, 2 * n_bins), dtype=np.uint64
            )[:, None]
            hashes = mix64(shingles + (rounds + 1) * _SEED_INCREMENT)
            bin_ids = np.where(
                rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds - n_bins
            )
            values = rounds << _ROUND_SHIFT | hashes >> (64 - _ROUND_SHIFT)
            flat_indices = set_ids * n_bins + bin_ids.view(np.int64)
            np.minimum.at(bins.ravel(), flat_indices.ravel(), values.ravel())
            unfilled = (bins == _EMPTY_BIN).any(axis=1)[set_ids]
            shingles = shingles[unfilled]
            set_ids = set_ids[unfilled]
            n_rounds = n_rounds + len(rounds)
        return bins

    def band_keys(self, bins: np.ndarray) -> np.ndarray:
        """Compute one LSH key per sketch and band. Different bands get different keys."""
        salted_hashes = mix64(
            bins + np.arange(bins.shape[1], dtype=np.uint64) * _SEED_INCREMENT
        )
        return (
            salted_hashes.reshape(len(bins), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def sketch_documents(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Sketch each row, returning doc_id, n_shingles, `digest`, `bands` and `parity`.

    `digest` is a 128-bit hash of the full shingle set. A bit in `parity` is set if an odd number of
    shingles hash to it, so the Hamming distance between two parity bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = sketcher.hashed_shingles(to_utf8_bytes(chunk["text"]))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "bands": _to_list_array(
                        sketcher.band_keys(sketcher.sketch(shingle_sets))
                    ),
                    "parity": _to_list_array(_compute_parity_bitmaps(shingle_sets)),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(sketch_batches, _SCHEMA)


def count_shared_shingles(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Count each document's shingles that also occur in another row, returned as `shared`.

    A duplicate doc_id gets the maximum count across its rows. Shingles that repeat within a chunk
    are shuffled once, with a null doc_id, so text common to many documents adds little cost.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=16 * CHUNK_BYTES):
            shingle_sets = sketcher.hashed_shingles(to_utf8_bytes(chunk["text"]))
            all_shingles, set_ids = _flatten_sets(shingle_sets)
            shingles, first_indices, counts = np.unique(
                all_shingles, return_index=True, return_counts=True
            )
            doc_keys = chunk.select(["doc_id", "version"])
            shingle_doc_keys = doc_keys.take(
                pa.array(set_ids[first_indices], mask=counts > 1)
            )
            for batch, shingle_col, size_col in (
                (
                    shingle_doc_keys,
                    shingles.view(np.int64),
                    pa.nulls(len(shingles), pa.int64()),
                ),
                (
                    doc_keys,
                    pa.nulls(len(shingle_sets), pa.int64()),
                    [len(hashes) for hashes in shingle_sets],
                ),
            ):
                yield batch.append_column("shingle", shingle_col).append_column(
                    "size", size_col
                )

    limit_arrow_batch_size(docs.sparkSession)
    df = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    df = spill(
        df.mapInArrow(
            explode_shingles, "doc_id long, version long, shingle long, size long"
        )
    )
    doc_key_aggs = [F.max(name).alias(name) for name in ("doc_id", "version")]
    shingle_counts = (
        df.dropna(subset="shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), *doc_key_aggs)
    )
    unshared = shingle_counts.filter(F.col("n") == 1).select(
        "doc_id", "version", F.lit(-1)
    )
    count_deltas = df.drop("shingle").union(unshared).dropna()
    shared_counts = count_deltas.groupBy("doc_id", "version").agg(
        F.sum("size").alias("shared")
    )
    return shared_counts.groupBy("doc_id").agg(F.max("shared").alias("shared"))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _flatten_sets(shingle_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(shingle_sets), np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )


def _compute_parity_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    shingles, set_ids = _flatten_sets(shingle_sets)
    n_bits = 64 * PARITY_WORDS
    flat_indices = set_ids * n_bits + (shingles & (n_bits - 1)).view(np.int64)
    parity_bits = np.bincount(flat_indices, minlength=len(shingle_sets) * n_bits) & 1
    return (
        np.packbits(parity_bits.astype(bool))
        .view("<i8")
        .reshape(len(shingle_sets), PARITY_WORDS)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        lengths_to_offsets([n_cols] * n_rows), matrix.ravel()
    )
