import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tallyhouse.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    documents,
    random_text,
    make_df,
    stored,
    with_conflicting_columns,
)
from tests.support import get_query_plan, shown

# Synthetic languages, each with its own alphabet.
EXAMPLES = [
    ("Abba, baba!", "ab"),
    ("abab", "ab"),
    ("ωψω ψωψ a", "gr"),
    ("123", "no"),
    ("x", None),
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_df(spark, "text string, lang string", [*EXAMPLES, (None, "ab")])
    return train_language_model(
        with_conflicting_columns(train_df), NgramHasher(bits=19)
    )


def count_ngrams(text: str) -> Counter:
    return Counter(
        text[i : i + size] for size in range(1, 5) for i in range(len(text) - size + 1)
    )


def test_classifies_held_out_documents_accurately(spark, small):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(small)}
    rows = document_languages(spark, small).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert 300 < len(is_correct) < 370 and sum(is_correct) >= 0.99 * len(is_correct)


def test_filter_drops_only_texts_in_unseen_scripts(spark, small):
    trained_model = train_language_model(read_table(spark, small))
    known_texts = [
        doc["text"] for doc in stored(small) if any(map(str.isalpha, doc["text"] or ""))
    ]
    # Synthetic words in Cyrillic, Chinese and Greek scripts.
    scripts = ["абвгдежз", "山川日月火水", "αβγδε"]
    unseen_texts = [random_text(random.Random(4), 12, alphabet) for alphabet in scripts]
    docs_df = documents(spark, [*known_texts, *unseen_texts])
    assert shown(filter_by_language(docs_df, trained_model)) == list(
        enumerate(known_texts)
    )
    predictions, scores = trained_model.classify(unseen_texts)
    assert set(predictions) <= set(trained_model.languages) and scores.max() < 0.01


def test_scores_match_naive_bayes_posteriors(model):
    ngram_counts = {
        "ab": count_ngrams(" abba baba ") + count_ngrams(" abab "),
        "gr": count_ngrams(" ωψω ψωψ a "),
    }
    joint_probs = {"ab": 2 / 3, "gr": 1 / 3}
    for lang, counts in ngram_counts.items():
        for ngram, freq in count_ngrams(" a ψb ").items():
            joint_probs[lang] *= (
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**19)
            ) ** (freq / 4)
    [prediction], [score] = model.classify(["A... 7 Ψb"])
    assert model.languages == ("ab", "gr") and prediction == max(
        joint_probs, key=joint_probs.get
    )
    assert math.isclose(
        score, joint_probs[prediction] / sum(joint_probs.values()), rel_tol=1e-5
    )


def test_ngrams_do_not_cross_text_boundaries():
    normalised = {
        "a": " a ",
        "A.": " a ",
        " \n1 b,, ΑΣ ": " b ας ",
        "İ": " i̇ ",
        "x x x": " x x x ",
    }
    row_offsets, _, counts = NgramHasher(bits=19).count(["", *normalised, " ."])
    actual = [sorted(counts[start:end]) for start, end in pairwise(row_offsets)]
    assert actual[1:-1] == [
        sorted(count_ngrams(text).values()) for text in normalised.values()
    ]


def test_ngram_counting_has_bounded_peak_memory():
    texts = [random_text(random.Random(seed), 1000, "ab") for seed in range(20)]
    tracemalloc.start()
    try:
        NgramHasher().count(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 48 * sum(map(len, texts))


def test_label_scan_prunes_text_column(spark, tiny, monkeypatch):
    docs_df, plans = read_table(spark, tiny), []
    original_take = type(docs_df).take

    def spy_take(df, num_rows):
        plans.append(get_query_plan(df))
        return original_take(df, num_rows)

    monkeypatch.setattr(type(docs_df), "take", spy_take)
    assert train_language_model(docs_df).languages
    [plan] = plans
    assert "ReadSchema: struct<lang:string>" in plan


@pytest.mark.parametrize("room", [2, 10])
def test_training_counts_duplicates_and_ignores_texts_without_letters(
    spark, monkeypatch, room
):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", room << 16)
    examples = [
        *EXAMPLES,
        ("abab", "ab"),
        (None, "aa"),
        ("", "bb"),
        (None, "gr"),
        (None, None),
    ]
    trained_model = train_language_model(
        make_df(spark, "text string, lang string", examples)
    )
    assert trained_model.languages == ("ab", "gr")
    assert list(map(math.exp, trained_model.log_priors)) == pytest.approx(
        [3 / 4, 1 / 4]
    )
    assert list(trained_model.classify(["baba", "ψω", "½ ²"])[0]) == ["ab", "gr", "und"]


def test_language_identification_handles_edge_cases(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 34 🍇",
        "ψ",
        random_text(random.Random(0), 200_000, "ab"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, (4, "ψ"), (None, "BABA"))
    )
    predictions = shown(identify_languages(docs_df, model))
    assert [lang for _, lang, _ in predictions] == [
        "ab",
        *["und"] * 4,
        "gr",
        "gr",
        "ab",
    ]
    assert [score for _, lang, score in predictions if lang == "und"] == [0] * 4

    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert shown(filtered_df, "doc_id score") == [
        (doc_id, "own score") for doc_id in (None, 4, 4, 5)
    ]
    assert shown(filter_by_language(docs_df, model, languages=["gr"]), "doc_id") == [
        (4,),
        (4,),
    ]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_breaks_ties_alphabetically_and_handles_empty_training_set(spark):
    tied_df = make_df(spark, "text string, lang string", [("same", "b"), ("same", "a")])
    docs_df = documents(spark, ["same"])
    assert shown(identify_languages(docs_df, train_language_model(tied_df))) == [
        (0, "a", 0.5)
    ]
    empty_model = train_language_model(tied_df.limit(0))
    assert shown(identify_languages(docs_df, empty_model)) == [(0, "und", 0)]
    assert shown(
        filter_by_language(documents(spark, ["same", "12", None]), empty_model)
    ) == [(0, "same")]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 16)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(make_df(spark, "text string, lang string", EXAMPLES))
