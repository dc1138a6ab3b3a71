"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame functions.

Masking an address is not enough if it can be inferred from another word. The protected entities
are the values matched by the detectors. An entity e has information content IC(e) = -log p(e), of
which a term t reveals the pointwise mutual information PMI(e; t) = log p(e, t) / (p(e) p(t)).
Probabilities are estimated from document frequencies over the whole corpus. The ratio PMI / IC is
the term's disclosure: 1 if the term only occurs with the entity, 0 if the two are independent.

A term whose disclosure reaches the threshold is generalised to its taxonomy category or, if it has
none, to its prefix. The generalisation is counted and tested like any other term; if it still
reveals too much, the term is removed.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, row_as_struct
from tallyhouse.llm.personal_data import (
    DETECTORS,
    TERM_PATTERN,
    Detector,
    find_mentions,
    find_match_spans,
    extract_terms,
)
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.sources.scratch import spill

GENERALISED, REMOVED = "generalised", "removed"

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)
# Decoding strips one leading byte order mark, so prepend one to keep each UTF-32 slice intact.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for deciding whether a term reveals an entity.

    A term and an entity co-occur if they appear in the same document, at any distance. Every entity
    is scored, however rare. A term reveals an entity if its disclosure reaches `threshold` and the
    p-value of their co-occurrence is at most `significance`. Duplicate texts count as one
    co-occurrence. A single co-occurrence can only be significant in a corpus of at least
    1 / `significance` documents. Setting `significance` to 1 disables the test.

    Revealing terms are rewritten in documents that contain an entity, or in all documents if
    `everywhere` is set. `taxonomy` maps categories to their terms, case-insensitively; a term
    listed more than once belongs to its first category.
    """

    threshold: float = 0.85
    significance: float = 0.001
    stem_length: int = 3
    everywhere: bool = False
    detectors: Sequence[Detector] = DETECTORS
    taxonomy: Mapping[str, Collection[str]] = field(default_factory=dict)

    def broader(self, term: Column) -> Column:
        """Generalise a term to "[CATEGORY]" or "ste*". Neither can collide with a real term."""
        categories = (
            F.when(term.isin([t.lower() for t in terms]), _placeholder(F.lit(category)))
            for category, terms in self.taxonomy.items()
        )
        return F.coalesce(
            *categories, F.concat(F.substring(term, 1, self.stem_length), F.lit("*"))
        )


class Sanitiser:
    """Finds and redacts the entities in a corpus and the terms that reveal them.

    Null text is treated as empty and stays null. Every row is counted and returned regardless of
    its doc_id, and identical texts get identical results. The input is scanned up to four times.
    `disclosures` (term, documents, disclosure, chance) holds the scores of each candidate term.
    """

    def __init__(self, docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()):
        self._policy = policy
        # Include the id in the join key so that duplicate texts are spread across partitions.
        key = F.struct(
            F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
        )
        self._docs = docs.select(row_as_struct(docs), key.alias("key"))
        texts = self._docs.select("key", "row.text")

        prefilter = "|".join(f"(?:{detector.clue})" for detector in policy.detectors)
        candidates = (
            texts.dropna()
            if policy.everywhere
            else texts.filter(F.col("text").rlike(prefilter))
        )
        mentions = find_mentions(F.col("text"), policy.detectors)
        annotated = spill(candidates.withColumn("mentions", mentions))
        if not policy.everywhere:
            annotated = annotated.filter(F.size("mentions") > 0)

        self.disclosures = spill(_score_disclosures(texts, annotated, policy))
        self._found = SkewJoinTable(self._find_spans(annotated), "key", load="rows")

    def spans(self) -> DataFrame:
        """Return each row's doc_id and `spans` (start, end, kind, replacement), in code points.

        Spans are ordered by start, then by detector, with revealing terms last. Spans from
        different detectors may overlap; a term inside a detector's span gets no span of its own.
        """
        spans = F.transform("spans", lambda span: span.dropFields("rank"))
        return self._with_spans().select("row.doc_id", spans.alias("spans"))

    def documents(self) -> DataFrame:
        """Return the input with each span in `text` replaced. Rows without spans are unchanged.

        Overlapping spans are merged and use the first replacement. `n_chars` is updated if present.
        """
        row = F.col("row").withField("text", F.col("clean"))
        if "n_chars" in self._docs.schema["row"].dataType.names:
            row = row.withField("n_chars", F.length("clean").cast("long"))
        redacted = F.when(
            F.size("spans") > 0, _replace_spans(F.col("row.text"), F.col("spans"))
        )
        row = F.when(F.col("clean").isNull(), F.col("row")).otherwise(row).alias("row")
        return (
            self._with_spans().withColumn("clean", redacted).select(row).select("row.*")
        )

    def _with_spans(self) -> DataFrame:
        joined = self._found.join_to(self._docs, "key", "left")
        return joined.withColumn(
            "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
        )

    def _revealing_terms(self) -> DataFrame:
        """Return each term to rewrite, its document frequency (`documents`) and `replacement`."""
        policy = self._policy
        revealing = self.disclosures.filter(F.col("disclosure") >= policy.threshold)
        term = F.col("term")
        generalisation = F.col("broader")
        is_generalised = term.endswith("*") | term.endswith("]")
        unsafe_forms = (
            revealing.filter(is_generalised)
            .select("term", "documents")
            .toDF("broader", "holders")
        )
        unsafe_lookup = SkewJoinTable(unsafe_forms, "broader", load="holders")
        terms = revealing.filter(
            ~is_generalised & (F.col("chance") <= policy.significance)
        )
        terms = terms.withColumn("broader", policy.broader(term))
        can_generalise = F.col("holders").isNull() & ~generalisation.startswith(term)
        replacement = F.when(can_generalise, generalisation).otherwise(
            _placeholder(F.lit(REMOVED))
        )
        terms = unsafe_lookup.join_to(terms, "term", "left")
        return terms.select("term", "documents", replacement.alias("replacement"))

    def _find_spans(self, annotated: DataFrame) -> DataFrame:
        """Return one row per key with spans, along with that key's input row count (`rows`)."""
        revealing = SkewJoinTable(self._revealing_terms(), "term", load="documents")
        terms = F.explode(F.array_distinct(extract_terms(F.col("text")))).alias("term")
        doc_rewrites = revealing.join_to(annotated.select("key", terms), "key")
        rewrites = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
        doc_rewrites = doc_rewrites.groupBy("key").agg(rewrites.alias("rewrites"))

        kinds = F.lit([detector.kind for detector in self._policy.detectors])
        entity_spans = F.transform(
            "mentions",
            lambda mention: _build_span(
                mention,
                F.array_position(kinds, mention["kind"]),
                mention["kind"],
                _placeholder(mention["kind"]),
            ),
        )
        term_spans = _term_spans(F.col("text"), F.col("rewrites"), F.size(kinds) + 1)
        uncovered = F.filter(
            term_spans, lambda span: ~_is_covered(span, F.col("mentions"))
        )
        spans = F.when(F.col("rewrites").isNull(), entity_spans).otherwise(
            F.concat(entity_spans, uncovered)
        )
        return (
            annotated.join(doc_rewrites, "key", "left")
            .groupBy("key", F.sort_array(spans).cast(_SPANS_SCHEMA).alias("spans"))
            .agg(F.count("*").alias("rows"))
        )


def _score_disclosures(
    texts: DataFrame, annotated: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Score each term or generalisation that co-occurs with an entity.

    `documents` is its document frequency and `disclosure` its highest score. `chance` is the lowest
    p-value among the entities for which it reaches the threshold, or null if there are none.
    """
    terms = bind_once(
        F.array_distinct(extract_terms(F.col("text"))),
        lambda doc_terms: F.array_union(
            doc_terms, F.transform(doc_terms, policy.broader)
        ),
    )
    entities = F.array_distinct(F.col("mentions.entity")).alias("entities")
    entity_texts = (
        annotated.filter(F.size("mentions") > 0).groupBy("text", entities).count()
    )
    entity_texts = entity_texts.select(F.xxhash64("text"), "count", "entities", terms)
    entity_texts = spill(entity_texts.toDF("holder", "copies", "entities", "terms"))
    cooccurrences = (
        _entities_to_score(entity_texts)
        .join(entity_texts.select("holder", "terms"), "holder")
        .withColumn("term", F.explode("terms"))
        .groupBy("entity", "mentioning", "texts", "term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("meetings"))
    )
    # Entities with equal counts get equal scores. Deduplicating them leaves only a few rows even
    # for the most frequent term.
    distinct_counts = cooccurrences.drop("entity").distinct()

    exploded_terms = texts.select(F.explode(terms).alias("term"))
    doc_frequencies = exploded_terms.groupBy("term").agg(
        F.count("*").alias("documents")
    )

    # Add one so that an entity found in every document still has positive information content.
    corpus_size = texts.count() + 1
    information_content = F.log(corpus_size / F.col("mentioning"))
    conditional_information = F.log(
        F.greatest("documents", "together") / F.col("together")
    )
    disclosure = 1 - conditional_information / information_content
    p_value = F.when(
        disclosure >= policy.threshold, _cooccurrence_p_value_bound(corpus_size)
    )
    by_term = distinct_counts.join(doc_frequencies, "term").groupBy("term", "documents")
    return by_term.agg(
        F.max(disclosure).alias("disclosure"), F.min(p_value).alias("chance")
    )


def _entities_to_score(entity_texts: DataFrame) -> DataFrame:
    """Return entity-text pairs with each entity's row (`mentioning`) and distinct `texts` counts.

    Entities found in exactly the same texts co-occur with the same terms, so only one
    representative is kept. This avoids pairing every term with every address in a long list.
    """
    pairs = entity_texts.select(
        "holder", "copies", F.explode("entities").alias("entity")
    )
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "holder")) for seed in range(2))
    )
    entities = pairs.groupBy("entity").agg(
        F.sum("copies").alias("mentioning"),
        F.count("*").alias("texts"),
        digest.alias("digest"),
    )
    representatives = entities.groupBy("mentioning", "texts", "digest").agg(
        F.min("entity").alias("entity")
    )
    return SkewJoinTable(
        representatives.drop("digest"), "entity", load="texts"
    ).join_to(pairs, "holder")


def _cooccurrence_p_value_bound(corpus_size: int) -> Column:
    """Bound the probability that an unrelated term is in at least `meetings` of an entity's `texts`.

    This is Hoeffding's upper bound on the hypergeometric tail, which is exact for a single text.
    """

    def relative_entropy(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log(p / q)).otherwise(0)

    term_only_count = F.greatest("documents", "together") - F.col("together")
    expected = (term_only_count + F.col("meetings")) / (
        corpus_size - F.col("mentioning") + F.col("texts")
    )
    observed = F.greatest(F.col("meetings") / F.col("texts"), expected)
    return F.exp(
        -F.col("texts")
        * (
            relative_entropy(observed, expected)
            + relative_entropy(1 - observed, 1 - expected)
        )
    )


def _placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _build_span(
    match: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        rank.cast("int").alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _term_spans(text: Column, rewrites: Column, rank: Column) -> Column:
    def match_to_span(match: Column) -> Column:
        def build_replacement_span(replacement: Column) -> Column:
            is_removed = replacement == _placeholder(F.lit(REMOVED))
            kind = F.when(is_removed, REMOVED).otherwise(GENERALISED)
            return _build_span(match, rank, kind, replacement)

        return bind_once(
            F.try_element_at(rewrites, F.lower(match["value"])), build_replacement_span
        )

    spans = F.transform(find_match_spans(text, TERM_PATTERN), match_to_span)
    return F.filter(spans, lambda span: span["replacement"].isNotNull())


def _is_covered(span: Column, others: Column) -> Column:
    start, end = span["start"], span["end"]
    return F.exists(
        others, lambda other: (other["start"] <= start) & (end <= other["end"])
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Return `text` with its sorted `spans` replaced.

    With starts and ends sorted independently, gaps occur exactly where a span starts at or after
    the previous end. UTF-32 is fixed-width, so each gap can be sliced without rescanning the text.
    """

    def rebuild_text(inputs: Column) -> Column:
        encoded_text = inputs["points"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(encoded_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_gap_and_span(span: Column, i: Column) -> Column:
            gap = slice_text(ends[i], span["start"])
            return F.when(ends[i] <= span["start"], F.concat(gap, span["replacement"]))

        suffix = slice_text(F.element_at(ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, render_gap_and_span), suffix)

    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return bind_once(
        F.struct(F.encode(text, "UTF-32").alias("points"), ends.alias("ends")),
        rebuild_text,
    )
