"""Tests for toxicity scoring. The insults and their misspellings are synthetic."""

import random

import pytest

from tallyhouse.llm.fuzzy_trie import FuzzyTrie
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from tallyhouse.llm.toxicity import Lexicon, ToxicityScorer, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_df,
    stored,
    with_conflicting_columns,
)
from tests.support import shown

LEXICON = Lexicon.of({"dunderhead": 0.9, "oaf": 0.6})


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_states", [5, 50_000])
def test_trie_search_matches_brute_force_edit_distance(max_states):
    rng = random.Random(1)
    terms = {term: rng.randrange(3) for term in random_text(rng, 40, "abé").split()}
    trie = FuzzyTrie(terms, max_states)
    for word in ["", "a", *terms, *random_text(rng, 500, "aabbééxy").split()]:
        distances = ((term, edit_distance(word, term)) for term in sorted(terms))
        assert list(trie.search(word)) == [
            (term, n) for term, n in distances if n <= terms[term]
        ]


def test_stem_distance_is_minimum_over_word_prefixes():
    rng = random.Random(4)
    spellings = random_text(rng, 40, "abé").split()
    terms = {
        spelling + rng.choice(["", "*"]): rng.randrange(3) for spelling in spellings
    }
    trie = FuzzyTrie(terms)

    def compute_distance(word: str, term: str) -> int:
        prefixes = (
            [word[:n] for n in range(len(word) + 1)] if term.endswith("*") else [word]
        )
        return min(edit_distance(prefix, term.rstrip("*")) for prefix in prefixes)

    for word in ["", *random_text(rng, 300, "aabbééx*").split()]:
        distances = ((term, compute_distance(word, term)) for term in sorted(terms))
        assert list(trie.search(word)) == [
            (term, n) for term, n in distances if n <= terms[term]
        ]


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What a DUNDERHEAD.", True),
        ("what a dund3rh*ad", True),
        ("what a dunderheaad", True),
        ("an oak, a loaf and a thunderstorm", False),
        ("The sign read \"dunderhead\" and «dunderhead» and 'dunderhead'.", False),
        ("> what a dunderhead\nThat was uncalled for.", False),
        ("The word dunderhead is old.", False),
        ("I said you dunderhead", True),
        ("So it is said. Dunderhead!", True),
        ('"Fine" dunderhead "indeed"', True),
        ("it's a dunderhead, isn't it", True),
    ],
)
def test_flags_misspellings_but_not_quotations(text, is_toxic):
    score, _ = ToxicityScorer(LEXICON).score(text)
    assert (score >= TOXICITY_THRESHOLD) == is_toxic


def test_precision_and_recall_on_held_out_labels(spark, medium):
    labels = {row["doc_id"]: row["toxic"] for row in stored(medium, "labels")}
    rows = toxicity_scores(spark, medium).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.95 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_learned_lexicon_ignores_neutral_words_and_benign_fuzzy_matches(spark):
    rng = random.Random(2)
    toxic = [f"the {random_text(rng, 20)} nitwit" for _ in range(12)]
    clean = [f"the {random_text(rng, 20)} outwit" for _ in range(90)]
    docs = with_conflicting_columns(
        documents(spark, [*toxic, *[toxic[0]] * 30, *clean, None])
    )
    label_rows = [(n, int(n < 42)) for n in range(133)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    labels = make_df(spark, "doc_id long, toxic int", label_rows)
    lexicon = learn_lexicon(docs, labels)
    assert list(lexicon.weights) == ["nitwit"] and "outwit" in lexicon.harmless
    scores = [
        ToxicityScorer(lexicon).score(text)[0] for text in ("n1twit", "outwit", "the")
    ]
    assert scores[0] >= TOXICITY_THRESHOLD and scores[1:] == [0, 0]
    assert learn_lexicon(docs, labels.filter("toxic = 0")) == Lexicon({})
    assert learn_lexicon(docs.limit(0), labels) == Lexicon({})


def test_learns_stem_from_single_occurrence_variants(spark):
    rng = random.Random(5)
    toxic = [
        f"{random_text(rng, 20)} zorrum{random_text(rng, 1, 'qrstuvw')}"
        for _ in range(12)
    ]
    clean = ["zorrumland", *(random_text(rng, 20) for _ in range(90))]
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n < 12)) for n in range(103)]
    )
    scorer = ToxicityScorer(learn_lexicon(documents(spark, [*toxic, *clean]), labels))
    texts = ["ZORRUMYXYXYX", '"zorrumyxyxyx"', "zorrumland", "zor"]
    assert [scorer.score(text)[0] >= TOXICITY_THRESHOLD for text in texts] == [
        True,
        False,
        False,
        False,
    ]


def test_detects_abusive_passage_in_long_clean_text(spark):
    rng = random.Random(6)
    toxic = [
        f"{random_text(rng, 20)} {word}" for word in ["zorrum"] * 60 + ["quyxter"] * 8
    ]
    clean = [random_text(rng, 20) for _ in range(500)]
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n < 68)) for n in range(568)]
    )
    scorer = ToxicityScorer(learn_lexicon(documents(spark, [*toxic, *clean]), labels))
    assert scorer.lexicon.density > 0

    padding = "and so on " * 50_000
    abusive = ["what a zorrum", "Quyxter. What a quyxter!"]
    benign = ['"zorrum zorrum zorrum"', "the word zorrum", "quyxter", ""]
    for passage in abusive + benign:
        score, _ = scorer.score(f"{padding}{passage} {padding}")
        assert (score >= TOXICITY_THRESHOLD) == (passage in abusive)


def test_scores_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(3), 100_000, 'xyz')} {'o' * 100_000} oaf"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text], *[(None, "İ🍇 oaf")] * 2)
    )
    scored = shown(score_toxicity(docs, LEXICON))
    assert [score for _, score, _ in scored] == [
        0.6,
        0.6,
        *[0] * len(EDGE_CASE_TEXTS),
        0.6,
    ]
    assert scored[0][2] == [(3, 6, "oaf", 0, False, 0.6)]
    assert {score for score, in shown(score_toxicity(docs, Lexicon({})), "score")} == {
        0
    }
    assert score_toxicity(docs.limit(0), LEXICON).collect() == []
