"""Learn a toxicity lexicon from labelled documents.

Words are scored by the log-likelihood ratio of two hypotheses: an abusive word occurs almost only
in toxic documents, while an ordinary word occurs in them at the base rate. Only the top-scoring
words of each toxic document become candidates, which excludes words that merely co-occur with an
insult. Each candidate is then scored together with the words within a small edit distance. This
pools the spelling variants of rare insults and estimates match confidence at each distance.

Inflection spreads an insult's counts over many word forms, so stems are learned in the same way.
Each form counts once per stem, so one frequent word cannot flag every word that shares its prefix.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.llm.fuzzy_trie import WILDCARD, FuzzyTrie
from tallyhouse.llm.toxicity import TOKEN_PATTERN, Lexicon, max_edits
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.sources.scratch import materialize_lookup, spill

_MAX_TERM_LENGTH = 64
_STEM_LENGTHS = range(4, 11)


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Hyperparameters for lexicon training.

    Attributes:
        max_labelled: Maximum number of labelled documents, sampled by a hash of their id.
            Together with `nominees`, this also bounds the lexicon size.
        nominees: Maximum number of candidate words, and separately of stems, per toxic document.
        min_documents: Minimum number of distinct toxic texts a candidate must occur in.
        min_forms: Minimum number of distinct words a stem must occur in.
        purity: Fraction of the documents containing an abusive word that are labelled toxic.
        prior: Fraction of words that are abusive.
        per_edit: Confidence decay factor per edit for spellings unseen in the labelled data.
        min_weight: Matches with a lower weight are excluded.
    """

    max_labelled: int = 50_000
    nominees: int = 5
    min_documents: int = 2
    min_forms: int = 4
    purity: float = 0.95
    prior: float = 0.001
    per_edit: float = 0.7
    min_weight: float = 0.05


@dataclass(frozen=True)
class _LogOddsWeights:
    """Contribution of each toxic or clean document to the log odds that a word is abusive."""

    per_toxic: float
    per_clean: float
    prior: float

    def log_odds(self, n_toxic, n_clean):
        return n_toxic * self.per_toxic + n_clean * self.per_clean

    def chance(self, n_toxic: int, n_clean: int) -> float:
        log_odds = self.log_odds(n_toxic, n_clean) + math.log(self.prior)
        return (1 + math.tanh(log_odds / 2)) / 2


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    config: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Learn a lexicon from the texts in `docs` and their `labels` (doc_id, toxic as 0 or 1).

    Rows with a null doc_id, text or label are ignored. Identical texts are deduplicated and treated
    as toxic if any copy is labelled toxic. Returns an empty lexicon unless there are both toxic and
    clean examples.
    """
    examples = spill(_build_training_examples(docs, labels, config.max_labelled))
    words = examples.select("example", "is_toxic", F.explode("words").alias("word"))
    word_counts = words.groupBy("word").agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("clean"),
    )
    word_counts = spill(word_counts.filter(F.length("word") <= _MAX_TERM_LENGTH))
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return Lexicon({})
    base_rate = n_toxic / (n_toxic + n_clean)
    purity = max(config.purity, (1 + base_rate) / 2)
    scorer = _LogOddsWeights(
        math.log(purity / base_rate),
        math.log((1 - purity) / (1 - base_rate)),
        config.prior,
    )
    toxic_words = words.filter("is_toxic")
    terms = _select_candidate_terms(
        toxic_words, word_counts.withColumn("uses", F.col("toxic")), scorer, config
    )
    terms += _select_candidate_stems(toxic_words, word_counts, scorer, config)
    matches = _find_fuzzy_matches(word_counts, terms)
    weights = _estimate_term_weights(matches, scorer, config)
    allowlist = (
        row.word for row in matches if scorer.log_odds(row.toxic, row.clean) < 0
    )
    weighted_counts = defaultdict(float)
    for row in matches:
        if not row.edits and row.term in weights:
            weighted_counts[row.word] = max(
                weighted_counts[row.word], row.toxic * weights[row.term][0]
            )
    [n_toxic_chars] = examples.filter("is_toxic").agg(F.sum("characters")).first()
    return Lexicon(
        weights,
        frozenset(allowlist),
        base_rate,
        math.fsum(weighted_counts.values()) / n_toxic_chars,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return one example per distinct labelled text, with its distinct words."""
    is_toxic = F.bool_or(F.col("toxic").cast("boolean")).alias("is_toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    sample = materialize_lookup(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled = docs.select("doc_id", "text").dropna().join(sample, "doc_id")
    texts = labelled.groupBy("text").agg(F.bool_or("is_toxic").alias("is_toxic"))
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    )
    examples = texts.select(F.xxhash64("text"), "is_toxic", F.length("text"), words)
    return examples.toDF("example", "is_toxic", "characters", "words")


def _select_candidate_stems(
    toxic_words: DataFrame,
    word_counts: DataFrame,
    scorer: _LogOddsWeights,
    config: LexiconTrainingConfig,
) -> list[str]:
    def extract_stem(length: int) -> Column:
        prefix = F.substring("word", 1, length)
        return F.when(F.length("word") >= length, F.concat(prefix, F.lit(WILDCARD)))

    stems = F.explode(
        F.array_compact(F.array(*map(extract_stem, _STEM_LENGTHS)))
    ).alias("word")
    is_toxic_form = scorer.log_odds(F.col("toxic"), F.col("clean")) > 0
    stem_counts = (
        word_counts.select("toxic", "clean", stems)
        .groupBy("word")
        .agg(
            F.count_if(is_toxic_form).alias("toxic"),
            F.count_if(~is_toxic_form).alias("clean"),
            F.sum("toxic").alias("uses"),
        )
    )
    eligible_stems = stem_counts.filter(F.col("toxic") >= config.min_forms)
    return _select_candidate_terms(
        toxic_words.select("example", stems), eligible_stems, scorer, config
    )


def _select_candidate_terms(
    toxic_words: DataFrame,
    term_counts: DataFrame,
    scorer: _LogOddsWeights,
    config: LexiconTrainingConfig,
) -> list[str]:
    scored = term_counts.withColumn(
        "log_odds", scorer.log_odds(F.col("toxic"), F.col("clean"))
    )
    scored = scored.filter(
        (F.col("toxic") >= config.min_documents) & (F.col("log_odds") > 0)
    )
    occurrences = (
        SkewJoinTable(scored, "word", load="uses")
        .join_to(toxic_words, "example")
        .distinct()
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("log_odds"), "word")
    ranked = occurrences.withColumn("rank", F.row_number().over(rank_window))
    doc_counts = ranked.filter(F.col("rank") <= config.nominees).groupBy("word").count()
    return [
        row.word
        for row in doc_counts.filter(F.col("count") >= config.min_documents).collect()
    ]


def _find_fuzzy_matches(word_counts: DataFrame, terms: list[str]) -> list[Row]:
    """Return (term, edits, word, toxic, clean) for each training word within a term's edit limit."""
    edit_limits = word_counts.sparkSession.sparkContext.broadcast(
        {term: max_edits(term) for term in terms}
    )

    def match_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(edit_limits.value)
        for batch in batches:
            results = enumerate(map(trie.search, batch["word"].to_pylist()))
            if match_rows := [
                (index, *match) for index, matches in results for match in matches
            ]:
                indices, matched_terms, edits = map(list, zip(*match_rows, strict=True))
                yield batch.take(indices).add_column(0, "edits", edits).add_column(
                    0, "term", matched_terms
                )

    schema = "term string, edits long, word string, toxic long, clean long"
    return word_counts.mapInArrow(match_words, schema).collect()


def _estimate_term_weights(
    matches: Iterable[tuple], scorer: _LogOddsWeights, config: LexiconTrainingConfig
) -> dict[str, tuple[float, ...]]:
    counts_by_term = defaultdict(lambda: defaultdict(list))
    for term, edits, _, n_toxic, n_clean in matches:
        if term.endswith(WILDCARD):
            n_toxic, n_clean = (
                (1, 0) if scorer.log_odds(n_toxic, n_clean) > 0 else (0, 1)
            )
        counts_by_term[term][edits].append((n_toxic, n_clean))

    weights_by_term = {}
    for term, counts_by_distance in sorted(counts_by_term.items()):
        weights, n_toxic, n_clean = [0.0], 0, 0
        for edits in range(max_edits(term) + 1):
            n_toxic += sum(count for count, _ in counts_by_distance[edits])
            n_clean += sum(count for _, count in counts_by_distance[edits])
            weights[0] = max(
                weights[0],
                scorer.chance(n_toxic, n_clean) * n_toxic / (n_toxic + n_clean + 1),
            )
        for edits in range(1, max_edits(term) + 1):
            # Estimate the weight of unseen variants from those seen exactly once (Good-Turing).
            n_toxic = counts_by_distance[edits].count((1, 0))
            n_clean = counts_by_distance[edits].count((0, 1))
            weights.append(
                min(
                    weights[-1],
                    (n_toxic + weights[-1] * config.per_edit) / (n_toxic + n_clean + 1),
                )
            )
        if weights := tuple(
            weight for weight in weights if weight >= config.min_weight
        ):
            weights_by_term[term] = weights
    return weights_by_term
