"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    broadcast,
    iter_chunks,
    to_code_points,
    limit_arrow_batch_size,
    to_strings,
)
from tallyhouse.llm.columns import row_as_struct

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and whitespace to a space, since they carry no language signal.
_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Each character yields several 4-byte n-gram hashes, so keep chunks small to fit the CPU cache.
_CHUNK_BYTES = 1 << 16
# Limit the model size (4 bytes per cell), since it is collected to the driver and broadcast.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams of 1 to `longest` characters to `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 16

    def __post_init__(self):
        if self.longest < 1 or not 8 <= self.bits <= 19:
            raise ValueError("n-grams need a length of 1 or more and 8 to 19 bits")

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-bucket count matrix in CSR format: row offsets, buckets and counts."""
        buckets, offsets = self._buckets(texts)
        for start, end in pairwise(offsets.tolist()):
            buckets[start:end].sort()
        is_boundary = np.empty(len(buckets) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            np.searchsorted(boundaries, offsets),
            buckets[boundaries[:-1]].astype(np.intp),
            np.diff(boundaries),
        )

    def _buckets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of n-gram hash buckets and the offsets that delimit each text."""
        code_points, offsets = _normalise_texts(texts)
        buckets_by_length = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for shift in range(self.longest):
            hashes = hashes[:-1]
            hashes ^= code_points[shift:]
            hashes *= _HASH_MULTIPLIER
            buckets_by_length.append(hashes >> (32 - self.bits))
        ngram_counts = np.maximum(
            np.diff(offsets)[:, None] - np.arange(self.longest), 0
        )
        bucket_slices = [
            buckets[start : start + count]
            for start, text_counts in zip(
                offsets[:-1].tolist(), ngram_counts.tolist(), strict=True
            )
            for buckets, count in zip(buckets_by_length, text_counts, strict=True)
        ]
        return np.concatenate(bucket_slices), lengths_to_offsets(
            ngram_counts.sum(axis=1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier with a uniform background class for unknown languages.

    The background class has prior odds `unknown_odds` and is never predicted. It absorbs the
    posterior mass for scripts missing from the training data, which would otherwise be assigned to
    the closest known language with high confidence.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NgramHasher
    unknown_odds: float = 0.001

    def classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior, breaking ties by name."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        offsets, buckets, counts = self.ngrams.count(texts)
        counts = counts.astype(np.float64)
        log_likelihoods = [
            np.add.reduceat(log_probs.take(buckets) * counts, offsets[:-1])
            for log_probs in self.log_probabilities
        ]
        # Every n-gram length covers the same characters, so average them to avoid overcounting.
        scores = np.transpose(log_likelihoods) / self.ngrams.longest + self.log_priors
        uniform_log_likelihood = (
            np.add.reduceat(counts, offsets[:-1]) * self.ngrams.bits * np.log(0.5)
        )
        unknown_scores = uniform_log_likelihood / self.ngrams.longest + np.log(
            self.unknown_odds
        )
        log_normaliser = np.logaddexp(
            np.logaddexp.reduce(scores, axis=1), unknown_scores
        )
        # The model is stored as float32, so further digits would be noise.
        posteriors = np.exp(scores.max(axis=1) - log_normaliser).round(6)
        predictions = np.take(self.languages, scores.argmax(axis=1))
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        return np.where(has_letters, predictions, UNDETERMINED), np.where(
            has_letters, posteriors, 0.0
        )


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of every row with a letter and a `lang`, including duplicates.

    N-gram counts are pre-aggregated per task, and only one language-by-bucket matrix is collected.
    Raises ValueError if there are so many labels that it would exceed `MAX_MODEL_CELLS`.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )
    num_buckets = 1 << hasher.bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    # Listing all labels avoids a text scan. Filter to those with usable text only if over the limit.
    labels = _collect_labels(docs, max_languages + 1)
    if len(labels) > max_languages:
        labels = _collect_labels(labelled, max_languages + 1)
    if len(labels) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; check the labels or hash to fewer bits"
        )
    label_to_index = {language: index for index, language in enumerate(labels)}
    # Each language has one cell per bucket, plus a final cell for its document count.
    row_width = num_buckets + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(row_width, np.int64))
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            offsets, buckets, counts = hasher.count(to_strings(chunk["text"]))
            languages = chunk["lang"].to_pylist()
            for language, (start, end) in zip(
                languages, pairwise(offsets.tolist()), strict=True
            ):
                language_totals = totals[label_to_index[language]]
                np.add.at(language_totals, buckets[start:end], counts[start:end])
                language_totals[-1] += 1
        for index, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": index * row_width + nonzero, "n": counts[nonzero]}
            )

    cells = labelled.mapInArrow(count_ngrams, "cell long, n long").groupBy("cell")
    cells = cells.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), row_width))
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    has_docs = counts[:, -1] > 0
    doc_counts, counts = counts[has_docs, -1], counts[has_docs, :-1] + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    languages = tuple(compress(labels, has_docs))
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, hasher
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and its posterior `score` for every row, including duplicates.

    Predictions use only the text and require no shuffle. The result is `und` with score 0 if the
    text is null or has no letters, or if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (any if None) with a score of at least `min_score`.

    Rows are returned unchanged, and texts without letters are always dropped. If the model has no
    languages and `languages` is None, all other rows are kept, as there is no basis to reject them.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _predict_language(docs.sparkSession, model, F.col("text"))
    scored_docs = docs.select(row_as_struct(docs), F.inline(F.array(prediction)))
    is_accepted = F.col("lang_pred").isin(sorted(allowed_languages)) & (
        F.col("score") >= min_score
    )
    return scored_docs.filter(is_accepted).select("row.*")


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    limit_arrow_batch_size(spark)
    broadcast_model = broadcast(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], size=_CHUNK_BYTES)
        predictions = [
            broadcast_model.value.classify(to_strings(chunk["text"]))
            for chunk in chunks
        ]
        columns = [
            pa.array(np.concatenate(column))
            for column in zip(*predictions, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text)


def _collect_labels(docs: DataFrame, limit: int) -> list[str]:
    return sorted(
        label for [label] in docs.select("lang").dropna().distinct().take(limit)
    )


def _normalise_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts, collapse repeated spaces, and return code points and offsets."""
    padded = [
        f" {text} ".lower().encode().translate(_NON_LETTERS_TO_SPACE).decode()
        for text in texts
    ]
    code_points, offsets = to_code_points(padded)
    is_space = code_points == ord(" ")
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
