import random
import zlib
from collections import Counter, defaultdict

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    assign_shards,
    link_exact_duplicates,
    allocate_move_quotas,
)
from tallyhouse.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    stored,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF

LINKS_SCHEMA = "src long, dst long"


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = [len(slots) for slots in slots_by_shard]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_exact_duplicates_share_a_shard(spark, small):
    rows = document_shards(spark, small).collect()
    assert_balanced_and_contiguous(rows, 24)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in stored(small)}
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts.pop(row.doc_id)
        assert (row["size"], row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards_by_text[text].add(row.shard)
    assert not texts and all(len(shards) == 1 for shards in shards_by_text.values())


def test_detects_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(1)
    links = [(n, rng.randrange(n % 4, 200, 4)) for n in range(200) for _ in range(6)]
    sharded_df = assign_shards(
        documents(spark, [""] * 200), make_df(spark, LINKS_SCHEMA, links), 4, passes=6
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.45 * len(links)


def test_handles_edge_case_rows_and_group_larger_than_a_shard(spark):
    texts = [
        *["copy"] * 30,
        *EDGE_CASE_TEXTS * 2,
        "long " * 200_000,
        *map(str, range(40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, (None, "copy"), (None, None), (5, "copy"))
    )
    with configured(spark, NO_BROADCAST_CONF):
        invalid_links = make_df(spark, LINKS_SCHEMA, [(1, 1), (1, None), (2, 999)])
        rows = assign_shards(
            docs, link_exact_duplicates(docs, "text").union(invalid_links), 8
        ).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in docs.collect()
    )
    assert {row.node for row in rows} == {"own node"}
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 9


def test_small_groups_are_not_split_when_group_sizes_are_skewed(spark):
    small_group_texts = [f"group {n}" for n in range(300) for _ in range(2 + n % 4)]
    docs = documents(
        spark,
        [
            *["copy"] * 4000,
            *small_group_texts,
            *map(str, range(8000 - len(small_group_texts))),
        ],
    )
    rows = assign_shards(docs, link_exact_duplicates(docs, "text"), 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert (
        len({(row.text, row.shard) for row in rows if row.text.startswith("group")})
        == 300
    )


def test_assignment_is_locally_optimal_when_group_sizes_are_skewed(spark):
    rng = random.Random(3)
    links = {
        (n, rng.randrange(n - n % 20, n)) for n in range(80) for _ in "ab" if n % 20
    }
    links |= {(n, 100) for n in range(101, 10_100)}
    docs = documents(spark, [""] * 30_000)
    rows = assign_shards(docs, make_df(spark, LINKS_SCHEMA, links), 8).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    votes = defaultdict(Counter)
    for src, dst in links:
        votes[src][shard_by_doc[dst]] += 1
        votes[dst][shard_by_doc[src]] += 1
    linked_counts = Counter(shard_by_doc[node] for node in votes)
    available_shards = [
        shard for shard in range(8) if linked_counts[shard] < len(rows) // 8
    ]
    assert all(
        counts[shard] <= counts[shard_by_doc[n]]
        for n, counts in votes.items()
        for shard in available_shards
    )


def test_fewer_rows_than_shards(spark):
    for texts in ([], ["a", "a", "b"]):
        docs = documents(spark, texts)
        rows = assign_shards(docs, link_exact_duplicates(docs, "text"), 5).collect()
        assert len(rows) == len(texts)
        assert_balanced_and_contiguous(rows, 5)


def test_quotas_respect_shard_capacity_and_prefer_higher_gains():
    rng = random.Random(2)
    for _ in range(200):
        moves = [(*rng.sample(range(4), 2), rng.randrange(3)) for _ in range(12)]
        requested = {move: rng.randint(1, 9) for move in moves}
        capacity = [rng.randrange(4) for _ in range(4)]
        quotas, remaining_capacity = allocate_move_quotas(requested, capacity)
        for (source, target, gain_bucket), granted in quotas.items():
            assert 0 < granted <= requested[source, target, gain_bucket]
            capacity[source] += granted
            capacity[target] -= granted
        assert capacity == remaining_capacity and min(remaining_capacity) >= 0
    requested = {(0, 1, 0): 5, (0, 1, 3): 2, (1, 0, 0): 1}
    assert allocate_move_quotas(requested, [0, 2]) == (
        {(0, 1, 3): 2, (0, 1, 0): 1, (1, 0, 0): 1},
        [2, 0],
    )
