import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.batches import mix32
from tallyhouse.llm.fingerprints import (
    Anchors,
    SyncmerConfig,
    compare_texts,
    fingerprint_documents,
    match_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, shown

SCHEME = SyncmerConfig()


def reference_syncmers(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        value = sum(
            ord(c) * 0x9E3779B1**power for power, c in enumerate(reversed(smer))
        )
        return int(mix32(np.uint32([value % 2**32]))[0])

    hashes = [hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)]
    windows = (hashes[start : start + k - s + 1] for start in range(len(text) - k + 1))
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 6), (8, 3), (5, 4), (2, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(k, s):
    rng = random.Random(k)
    texts = [random_text(rng, 60, "abcé🍇"), "a" * 90, random_text(rng, 25), "ab" * 70]
    for text, anchors in zip(texts, SyncmerConfig(k, s).anchors(texts), strict=True):
        assert anchors.positions.tolist() == reference_syncmers(text, k, s)
        assert np.diff(anchors.positions).max() <= k - s
        kmers = [text[start : start + k] for start in anchors.positions]
        assert (
            len(set(kmers))
            == len(set(anchors.hashes))
            == len(set(zip(kmers, anchors.hashes)))
        )


def test_fingerprint_round_trip_preserves_anchors():
    for anchors in SCHEME.anchors([random_text(random.Random(1), 300), "", "short"]):
        parsed = Anchors.parse(anchors.fingerprint())
        assert parsed.positions.tolist() == anchors.positions.tolist()
        assert parsed.hashes.tolist() == anchors.hashes.tolist()


def test_locates_moved_passage_in_both_texts(spark):
    rng = random.Random(2)
    passage = random_text(rng, 100)
    prefix = random_text(rng, 50, "xyzé")
    revised_prefix = random_text(rng, 9)
    pairs = [
        (0, prefix + passage, revised_prefix + passage + random_text(rng, 40)),
        (1, passage, passage),
        (2, passage, prefix),
        (3, None, ""),
        (4, "short", "shirt"),
    ]
    pairs_df = make_df(spark, "doc_id long, text string, revised string", pairs)
    compared_df = compare_texts(pairs_df, {"new": "revised"})
    matches = shown(compared_df, "doc_id near_new new_passages")
    assert 0.35 < matches[0][1] < 0.65
    [(start, revised_start, length)] = matches[0][2]
    assert start - len(prefix) == revised_start - len(revised_prefix) < 32
    assert len(passage) - 64 < length <= len(passage) + 2
    assert [similarity for _, similarity, _ in matches[1:]] == [1, 0, 1, 0]

    revised_fingerprint = F.when(F.col("doc_id") < 3, F.col("new_fingerprint"))
    matched_df = compared_df.withColumn(
        "match", match_fingerprints(F.col("fingerprint"), revised_fingerprint)
    )
    assert shown(matched_df, "doc_id match.*") == [
        *matches[:3],
        (3, None, None),
        (4, None, None),
    ]


def test_fingerprinting_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(3), 200_000)]
    extra_rows = [(None, "no id"), (3, "one")]
    docs_df = with_conflicting_columns(documents(spark, texts, *extra_rows))
    expected = [
        (doc_id, len(text or ""), SCHEME.anchors([text or ""])[0].fingerprint())
        for doc_id, text in [*enumerate(texts), *extra_rows]
    ]
    assert shown(fingerprint_documents(docs_df)) == sort_rows(expected)
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
