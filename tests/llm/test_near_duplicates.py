import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.sketching import Sketcher
from tallyhouse.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import NO_BROADCAST_CONF, sort_rows, shown


def reference_components(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            i for shingle in shingles for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in texts
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    sketcher = Sketcher()
    rng = np.random.default_rng(size)
    hash_sets = [rng.integers(0, 2**64, size, np.uint64) for _ in range(200)]
    sketches = sketcher.sketch(hash_sets)
    subset_sketches = sketcher.sketch([hashes[size // 5 :] for hashes in hash_sets])
    assert sketches.max() < np.iinfo(np.uint64).max
    estimates = (sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / sketches.shape[1])
    assert (
        (sketcher.band_keys(sketches) == sketcher.band_keys(subset_sketches))
        .any(axis=1)
        .all()
    )
    assert (sketcher.sketch(hash_sets[7:8]) == sketches[7]).all()


def test_corpus_components_match_brute_force(spark, small):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small)}
    assert shown(near_duplicates(spark, small)) == reference_components(texts, 4)


def test_large_lsh_buckets_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.near_duplicates._BLOCK", 16)
    rng = random.Random(1)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    near_threshold = [
        apply_random_edits(original, rng, rng.randint(1, 3)) for _ in range(120)
    ]
    with_shared_prefix = [
        f"{passage} {random_text(rng, rng.randint(5, 30))}" for _ in range(120)
    ]
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    boundary_cases = [
        "a b c d e f g",
        "A B C D E F G h",
        "É b c d",
        "é b c d",
        "x y",
        "X  y",
    ]
    texts = [
        *near_threshold,
        *with_shared_prefix,
        *edit_chain,
        *boundary_cases,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(Sketcher(width=4), growth=10)
    with configured(spark, NO_BROADCAST_CONF):
        components_df = near_duplicate_components(documents(spark, texts), config)
        assert shown(components_df) == reference_components(dict(enumerate(texts)), 4)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    long_text = random_text(random.Random(2), 100_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} end", long_text, "ONE", None]
    extra_rows = [(None, "one"), (None, "one"), (3, "one"), (9, "ONE")]
    docs_df = with_conflicting_columns(documents(spark, texts, *extra_rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [*enumerate(texts[:8]), (10, None), (None, "one"), (None, "one")]
    assert shown(deduped_df, "doc_id text kept") == sort_rows(
        (*row, "own kept") for row in expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
