import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import Mixture, MixtureConfig
from tallyhouse.llm.queries import source_mix
from tallyhouse.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_df,
    uses_python_worker,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import NO_BROADCAST_CONF, shown

DOCS_SCHEMA = "doc_id long, source string, text string, n_chars long"


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped, budget = {}, 1.5 * sizes.total()
    while True:
        scale = (budget - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_exact_plan(plan: list, docs: list[dict]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    targets = reference_targets(sizes)
    assert len(plan) == len(docs)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row["size"] <= row.taken <= min(epochs + 1, 2) * row["size"]
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row["size"] and row.taken % row["size"])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values()) == 1


def test_samples_each_source_to_exact_budget(spark, small):
    assert_exact_plan(source_mix(spark, small).collect(), stored(small))


def test_mixture_matches_plan_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 3000),
        *(random_text(rng, 40) + "\n" for _ in range(300)),
    ]
    sources = rng.choices(["hot"] * 4 + [None, "", "Z", "é", "🍇"], k=len(texts))
    rows = [
        (i, *row, len(row[1] or ""))
        for i, row in enumerate(zip(sources, texts, strict=True))
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (None, "a", "no id", 5), (-1, "b", "", 0)])
    )
    config = MixtureConfig((5, 2, 1), volume=1.5, max_epochs=2)
    with configured(spark, NO_BROADCAST_CONF):
        mixture = Mixture(docs_df, config)
        plan = mixture.plan().collect()
        mixed_df = mixture.documents()
        mixed_rows = mixed_df.collect()
    originals = {row.doc_id: row.asDict() for row in docs_df.collect()}
    assert_exact_plan(plan, list(originals.values()))
    assert mixed_df.dtypes == docs_df.dtypes and not uses_python_worker(mixed_df)

    sampled_words = Counter()
    for row in mixed_rows:
        sampled_words[row.doc_id] += len(words(row.text))
        assert originals[row.doc_id]["text"].startswith(row.text)
        assert row.asDict() == originals[row.doc_id] | {
            "text": row.text,
            "n_chars": len(row.text),
        }
    assert sampled_words == Counter({row.doc_id: row.taken for row in plan})
    assert set(Mixture(docs_df.repartition(3), config).plan().collect()) == set(plan)


def test_handles_per_source_weights_and_duplicate_rows(spark):
    rows = [(1, "a", "w " * 10, 0)] * 4 + [
        (2, None, "x " * 10, 0),
        (3, "unlisted", "y " * 30, 0),
    ]
    mixture = Mixture(
        make_df(spark, DOCS_SCHEMA, rows), MixtureConfig({"a": 3, None: 1})
    )
    plan = shown(mixture.plan(), "doc_id target taken")
    assert plan == [(1, 60, 15)] * 4 + [(2, 20, 20), (3, 0, 0)]
    sizes = Counter(
        (row.doc_id, len(words(row.text))) for row in mixture.documents().collect()
    )
    assert sizes == {(1, 10): 4, (1, 5): 4, (2, 10): 2}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    mixture = Mixture(make_df(spark, DOCS_SCHEMA, rows), MixtureConfig())
    assert shown(mixture.plan()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mixture.documents().collect() == []
