import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.packing_plan import plan_packing, solve_configurations
from tallyhouse.llm.queries import packed_pieces, load_word_encoder
from tallyhouse.llm.tokenizing import Encoder, tokenize_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_df,
    stored,
    with_conflicting_columns,
)
from tests.support import sort_rows, shown


def reference_chunks(encoder: Encoder, docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    chunks = []
    for doc_id, text in docs:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoder.end_id,
        ]
        for index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sort_rows(chunks)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that the sequences have no gaps and fit within `capacity`, then return their count."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def test_corpus_packing_overhead_is_within_one_percent(spark, small):
    rows = packed_pieces(spark, small).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(small)]
    chunks = reference_chunks(load_word_encoder(), docs, 2048)
    assert sort_rows(row[:5] for row in rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


def test_configuration_solver_is_optimal_where_best_fit_is_not():
    sizes = np.array([51, 27, 26, 23])
    demands = np.array([600.0, 600, 600, 1200])
    assert sum(
        n for _, n in solve_configurations(sizes, demands, 100)
    ) == pytest.approx(900)
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    plans = [
        plan_packing(histogram, 100, 5, small_fraction) for small_fraction in (0.2, 1)
    ]
    assert [sum(layout.count for layout in plan) for plan in plans] == [900, 1100]


def test_plan_fills_capacity_left_by_rounding():
    rng = random.Random(3)
    histogram = Counter(
        min(20 + int(rng.lognormvariate(6, 1)), 2048) for _ in range(20_000)
    )
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    plan = plan_packing(histogram, 2048, 128, 0.25)
    assert sum(layout.count for layout in plan) <= 1.0015 * lower_bound


@pytest.mark.parametrize("seed", range(30))
def test_plan_allocates_exactly_one_slot_per_chunk(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 500])
    max_count = rng.choice([1, 9, 10**10])
    lengths = rng.choices(range(1, capacity + 1), k=rng.randrange(80))
    histogram = {length: rng.randint(1, max_count) for length in lengths}
    slot_counts = Counter()
    for layout in plan_packing(
        histogram, capacity, rng.choice([1, 4, 40]), rng.random()
    ):
        assert (
            0
            <= layout.free
            == capacity - sum(size * count for size, count in layout.parts)
        )
        for length, count in layout.parts:
            slot_counts[length] += count * layout.count
    assert slot_counts == Counter(histogram)


def test_per_word_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.tokenizing._MAX_REMEMBERED_WORDS", 5000)
    rng = random.Random(1)
    encoder = load_word_encoder()
    fragments = [
        *"aAΣé\u0301İ's1.!🍇 \t\n\x0b\x1c\x85\u00a0\u2003\x00",
        "<|endoftext|>",
        "'re",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    latin_chars = list(map(chr, range(33, 256)))
    texts += [
        " ".join(f"{first}{second} Sa{first}{second}." for second in latin_chars)
        for first in latin_chars
    ]
    expected = [
        chunk[4] for chunk in reference_chunks(encoder, list(enumerate(texts)), 2048)
    ]
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_packs_edge_case_documents_into_valid_sequences(spark):
    encoder = Encoder.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        random_text(rng, 20_000),
        *["same length"] * 40,
    ]
    extra_rows = [(None, "no id"), (None, "no id"), (3, "one")]
    docs_df = with_conflicting_columns(documents(spark, texts, *extra_rows))
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_pieces(docs_df, encoder, 16)), 16
    )
    rows = packed_df.collect()
    expected = reference_chunks(encoder, [*enumerate(texts), *extra_rows], 16)
    assert sort_rows(row[:5] for row in rows) == expected
    assert {row["rank"] for row in rows} == {"own rank"}

    sequences = dict(shown(assemble_sequences(packed_df), "sequence_id ids"))
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert (
        pack_pieces(tokenize_pieces(docs_df.limit(0), encoder, 16), 16).collect() == []
    )


def test_rejects_chunks_with_invalid_length(spark):
    chunks = [(1, 0, None), (2, 0, 0), (3, 0, 17), (4, 0, 16)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "doc_id long, piece int, length long", chunks), 16)
