"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Each
result is written as Parquet to the shared directory and read back, so losing an executor recomputes
at most one stage's tasks. All stages except the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.language import filter_by_language, train_language_model
from tallyhouse.llm.mixing import Mixture
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import (
    MIXTURE_CONFIG,
    SEQUENCE_TOKENS,
    read_table,
    load_word_encoder,
)
from tallyhouse.llm.sanitisation import Sanitiser
from tallyhouse.llm.tokenizing import tokenize_pieces
from tallyhouse.sources.scratch import spill


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents it cannot classify.

    This drops null texts, texts with no letters, and texts where no language is more probable than
    all others combined, including the unknown class. If no document is labelled, only the first
    two cases are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Duplicate rows are kept once. Null and blank texts never match and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and most are unchanged."""
    return Sanitiser(docs).documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. Upsampled copies of a document share its doc_id.

    Null is treated as a separate source. Null and blank texts have no words and are dropped.
    """
    return Mixture(docs, MIXTURE_CONFIG).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its two-byte token `ids`, sequence and offset.

    A null or empty text yields one piece with a single token id.
    """
    pieces = tokenize_pieces(docs, load_word_encoder(id_bytes=2), SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
