"""Predefined corpus queries over a directory with the `documents`, `labels` and `pages` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.mixing import Mixture, MixtureConfig
from tallyhouse.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.personal_data import DETECTORS
from tallyhouse.llm.quality import BASE_POLICY, apply_policy, evaluate_quality_rules
from tallyhouse.llm.sanitisation import Sanitiser
from tallyhouse.llm.sharding import assign_shards, link_exact_duplicates
from tallyhouse.llm.sketching import Sketcher
from tallyhouse.llm.tokenizing import Encoder, tokenize_pieces
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.llm.warc_pages import archive_pages, read_archived_pages
from tallyhouse.sources.scratch import new_scratch_path, spill

MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder(tokenizer_dir: str | None = None, id_bytes: int = 4) -> Encoder:
    """Load the word-level BPE tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Encoder.from_file(path, end_id=0, word_by_word=True, id_bytes=id_bytes)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words to sample per document for a mixture 150% the corpus size."""
    return Mixture(read_table(spark, sf_dir), MIXTURE_CONFIG).plan()


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the first in each cluster."""
    return near_duplicate_components(
        read_table(spark, sf_dir), SimilarityConfig(Sketcher(width=4))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    docs = read_table(spark, sf_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all its spans."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    doc_spans = Sanitiser(read_table(spark, sf_dir)).spans()
    return doc_spans.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch directory and read the records back."""
    path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, sf_dir, "pages"), path)
    return read_archived_pages(spark, path).drop("html")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned without the `held_out` labels."""
    docs = read_table(spark, sf_dir)
    held_out = _assign_fold(4) == 2
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = tokenize_pieces(
        read_table(spark, sf_dir), load_word_encoder(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialise the quality rule results and apply the base and current policies to them."""
    results = spill(evaluate_quality_rules(read_table(spark, sf_dir)))
    return apply_policy(results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (BASE_POLICY.broken() != 0).alias("base_failed"),
        *("kept", "policy_version", "failures"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating exact duplicates.

    Null texts are never treated as duplicates.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    docs = spill(docs)
    sharded = assign_shards(
        docs.drop("digest"), link_exact_duplicates(docs, "digest"), NUM_SHARDS
    )
    return sharded.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
