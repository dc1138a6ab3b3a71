"""Lexicon-based toxicity scoring with fuzzy matching and context-aware weighting."""

from bisect import bisect, bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    broadcast,
    iter_chunks,
    limit_arrow_batch_size,
    to_strings,
)
from tallyhouse.llm.fuzzy_trie import WILDCARD, FuzzyTrie

# Match letters and digits, plus symbols used inside a word to obfuscate a letter.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[*@$!]{1,2}+[\p{L}\p{M}\p{N}]++)*+"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)
_QUOTATION_RE = regex.compile(
    r"""
      "[^"\n]*+" | “[^“”\n]*+” | „[^„“\n]*+“ | «[^«»\n]*+» | ‘[^‘’\n]*+’
    | (?<!\w)'[^'\n]*+'(?!\w)
    | ^>.*
    """,
    regex.VERBOSE | regex.MULTILINE,
)
_SENTENCE_END_RE = regex.compile(r"[.!?]\s|\n")
_MAX_REMEMBERED_WORDS = 300_000
# Gauss-Laguerre nodes and weights for averaging over an exponentially distributed abuse intensity.
_INTENSITIES, _INTENSITY_SHARES = np.polynomial.laguerre.laggauss(8)
_HIT_FIELDS = (
    "start: int, end: int, term: string, edits: int, quoted: boolean, weight: double"
)
_SCHEMA = f"doc_id long, score double, hits array<struct<{_HIT_FIELDS}>>"


def max_edits(term: str) -> int:
    """Return a term's maximum edit distance. Stems match more broadly, so their limit is lower."""
    if term.endswith(WILDCARD):
        return 0 if len(term) < 9 else 1
    return 0 if len(term) < 4 else 1 if len(term) < 6 else 2


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, each with the probability of abuse at edit distance 0, 1, and so on.

    A term such as "dunder*" is a stem and matches any suffix.

    `harmless` is an allowlist of real words that resemble a term but never match. `base_rate` is
    the fraction of text that is toxic, and `density` is abusive words per character of toxic text.
    """

    weights: Mapping[str, tuple[float, ...]]
    harmless: frozenset[str] = frozenset()
    base_rate: float = 0.1
    density: float = 0.0

    def chance_of_abuse(self, weights: Sequence[float], n_chars: int) -> float:
        """Return the posterior probability that a text is toxic, given its hit weights.

        Toxic text is modeled as ordinary text plus abusive words at an unknown intensity. A single
        hit in a short text therefore scores its own weight, and more hits raise the score quickly.
        Longer toxic texts are expected to contain more hits, so each hit contributes less.
        """
        weights = np.minimum(weights, 0.9999)
        prior_odds = self.base_rate / (1 - self.base_rate)
        expected_hits = 1 + self.density * n_chars
        lifts = np.outer(
            _INTENSITIES, weights / (1 - weights) / prior_odds / expected_hits
        )
        likelihoods = np.expm1(np.log1p(lifts).sum(axis=1).clip(max=500))
        odds = prior_odds * (_INTENSITY_SHARES @ likelihoods) / expected_hits
        return round(float(odds / (1 + odds)), 9)

    @classmethod
    def of(cls, weights: Mapping[str, float], edit_decay: float = 0.7) -> "Lexicon":
        """Build a lexicon from manual term weights, multiplied by `edit_decay` for each edit."""
        return cls(
            {
                term.lower(): tuple(
                    weight * edit_decay**n for n in range(max_edits(term) + 1)
                )
                for term, weight in weights.items()
            }
        )


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting a hit by the `window` words on each side, within its sentence.

    The weight is multiplied by `quoted` inside quotation marks or on a line starting with ">", and
    by `reported` near a reported-speech marker. Outside quotations, a second-person word takes
    precedence and multiplies the odds of abuse by `addressed`.

    A passage consists of a hit and all hits within `window` words of it. Passages that score at
    least `decisive` on their own are not discounted for document length. Lower-scoring passages
    are, since they can occur by chance in a long non-toxic text.
    """

    window: int = 5
    quoted: float = 0.2
    reported: float = 0.25
    addressed: float = 3.0
    decisive: float = 0.95
    # Markers of reported speech or word mentions in English, German, French and Spanish.
    reporting_words: frozenset[str] = frozenset(
        "said says wrote called calling quoted quote word term slur insult "
        "sagte schrieb nannte wort beleidigung "
        "disait écrit traité mot insulte "
        "dijo escribió llamó palabra insulto".split()
    )
    # Second-person words in the same languages.
    addressing_words: frozenset[str] = frozenset(
        "you your yourself du dich dir euch tu toi vous tú eres usted".split()
    )


@dataclass
class ToxicityScorer:
    """Scores one text at a time, caching non-matching words to avoid repeated lookups."""

    lexicon: Lexicon
    context: ContextConfig = ContextConfig()
    _trie: FuzzyTrie | None = None
    _plain: set[str] = field(default_factory=set)

    def score(self, text: str) -> tuple[float, list[tuple]]:
        """Return the probability that a text is toxic, along with its lexicon hits.

        Uses the document score unless the top passage score is higher and reaches the `decisive`
        threshold. Of the mentions (quoted or reported hits), only the highest-weighted one counts,
        so repeated quoting does not inflate the score.
        """
        if not self._may_have_hits(text):
            return 0.0, []
        hits = list(self._hits(text))
        max_mention_weight = max(
            (weight for *_, quoted, weight in hits if quoted), default=0
        )
        direct_hits = [
            (start, end, weight)
            for start, end, *_, quoted, weight in hits
            if not quoted
        ]
        doc_score = self.lexicon.chance_of_abuse(
            [max_mention_weight, *(hit[-1] for hit in direct_hits)], len(text)
        )
        max_passage_score = max(self._passage_scores(text, direct_hits), default=0)
        return (
            max(doc_score, max_passage_score)
            if max_passage_score >= self.context.decisive
            else doc_score
        ), hits

    def _passage_scores(
        self, text: str, hits: Sequence[tuple[int, int, float]]
    ) -> Iterator[float]:
        """Score the passage around each hit as a standalone text."""
        window, positions = self.context.window, [0]
        for (_, end, _), (start, _, _) in pairwise(hits):
            gap_tokens = list(islice(_TOKEN_RE.finditer(text, end, start), window))
            positions.append(positions[-1] + len(gap_tokens) + 1)
        for pos in positions[: len(hits)]:
            window_hits = hits[
                bisect_left(positions, pos - window) : bisect(positions, pos + window)
            ]
            starts, ends, weights = zip(*window_hits, strict=True)
            yield self.lexicon.chance_of_abuse(weights, ends[-1] - starts[0])

    def _match(self, word: str) -> tuple[float, str, int] | None:
        """Return (weight, term, edit distance) for a lowercase word's best match, or None."""
        weights = self.lexicon.weights
        if self._trie is None:
            self._trie = FuzzyTrie(
                {term: len(term_weights) - 1 for term, term_weights in weights.items()}
            )
        matches = self._trie.search(word)
        if not matches or word in self.lexicon.harmless:
            return None
        return max((weights[term][edits], term, edits) for term, edits in matches)

    def _may_have_hits(self, text: str) -> bool:
        if len(self._plain) > _MAX_REMEMBERED_WORDS:
            self._plain.clear()
        for word in set(text.lower().split()) - self._plain:
            if any(
                map(self._match, [word] if word.isalpha() else _TOKEN_RE.findall(word))
            ):
                return True
            self._plain.add(word)
        return False

    def _hits(self, text: str) -> Iterator[tuple]:
        quote_bounds = [
            offset
            for quotation in _QUOTATION_RE.finditer(text)
            for offset in quotation.span()
        ]
        sentence_bounds = [
            0,
            *(delimiter.end() for delimiter in _SENTENCE_END_RE.finditer(text)),
            len(text),
        ]
        for start, end in zip(sentence_bounds, sentence_bounds[1:], strict=False):
            if not self._may_have_hits(text[start:end]):
                continue
            tokens = list(_TOKEN_RE.finditer(text, start, end))
            words = [token[0].lower() for token in tokens]
            for pos, token in enumerate(tokens):
                if match := self._match(words[pos]):
                    weight, term, edits = match
                    window = self.context.window
                    context_words = words[max(pos - window, 0) : pos + window + 1]
                    in_quotes = bisect(quote_bounds, token.start()) % 2 == 1
                    yield *token.span(), term, edits, *self._weigh(
                        weight, context_words, in_quotes
                    )

    def _weigh(
        self, weight: float, context_words: list[str], in_quotes: bool
    ) -> tuple[bool, float]:
        """Return whether a hit is a quoted or reported mention, and its context-adjusted weight."""
        context = self.context
        is_reported = not context.reporting_words.isdisjoint(context_words)
        has_second_person = not context.addressing_words.isdisjoint(context_words)
        if in_quotes:
            return True, weight * context.quoted * (
                context.reported if is_reported else 1
            )
        if has_second_person:
            return False, weight * context.addressed / (
                1 + weight * (context.addressed - 1)
            )
        return is_reported, weight * (context.reported if is_reported else 1)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextConfig = ContextConfig()
) -> DataFrame:
    """Return doc_id, a toxicity `score` from 0 to 1 and `hits` for each row, including duplicates.

    Each hit has its code point offsets, the matched term, the edit distance, a `quoted` flag for
    quoted or reported speech, and its weight. The score depends only on the row's full text and is
    0 when there are no hits, including for null or empty text. The lexicon is broadcast, so no
    shuffle is needed.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    limit_arrow_batch_size(docs.sparkSession)
    scorer_bc = broadcast(docs.sparkSession, ToxicityScorer(lexicon, context))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            scores, hits = zip(
                *map(scorer_bc.value.score, to_strings(chunk["text"])), strict=True
            )
            doc_ids = chunk["doc_id"].cast(pa.int64())
            yield pa.record_batch(
                [doc_ids, list(scores), list(hits)], schema=arrow_schema
            )

    return docs.select("doc_id", "text").mapInArrow(score_batches, schema)
