"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tallyhouse.llm.personal_data import build_phrase_detector
from tallyhouse.llm.queries import personal_data_spans
from tallyhouse.llm.sanitisation import DisclosurePolicy, Sanitiser
from tallyhouse.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_worker,
    stored,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, sort_rows, shown

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111-1111 1111"


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit << index % 2, 10)) for index, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_mask(text: str | None) -> str | None:
    masked, cursor = "", 0
    for kind, start, end in reference_spans(text):
        if start >= cursor:
            masked += f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    return text and masked + text[cursor:]


def test_corpus_pii_spans_match_reference(spark, small):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, small).collect()
    }
    for doc in stored(small):
        spans, row = reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        expected = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == bool(
            row.spans
        )
    assert not rows_by_id


def test_masking_matches_reference_on_overlapping_spans_and_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a@b.c", "_d@e.f", "1.2.3.4", "0255", "256", CARD, "+1 (784) 555-8120"]
    fragments += [*"@.+- 7é🍇\n\ufeff", "00000000000000"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=9)) for _ in range(1500)),
    ]
    extra_rows = [(None, "a@b.c"), (None, "a@b.c"), (7, texts[7]), (7, CARD)]
    docs_df = with_conflicting_columns(documents(spark, texts, *extra_rows))
    with configured(spark, NO_BROADCAST_CONF):
        sanitiser = Sanitiser(docs_df, DisclosurePolicy(threshold=math.inf))
        span_rows = sanitiser.spans().collect()
        masked_df = sanitiser.documents()
        rows = [*enumerate(texts), *extra_rows]
        assert shown(masked_df, "doc_id text spans") == sort_rows(
            (doc_id, reference_mask(text), "own spans") for doc_id, text in rows
        )
    actual = (
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans]) for row in span_rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert masked_df.dtypes == docs_df.dtypes and not uses_python_worker(masked_df)


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark):
    texts = ["a" * 300_000 + " @", "1" * 300_000 + ".1", "x@y" + ".z" * 100_000]
    texts.append("é a@b.c " * 20_000)
    masked = shown(Sanitiser(documents(spark, texts)).documents())
    assert masked == list(enumerate([*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]))


@pytest.mark.parametrize("everywhere", [False, True])
def test_generalises_or_removes_quasi_identifiers(spark, everywhere):
    rng = random.Random(2)
    pii_texts = [
        f"{random_text(rng, 3)} Zyxwell, the stonemason: z@example.org"
        for _ in range(6)
    ]
    duplicates = ["one rare wording c@example.org"] * 6
    background_texts = [f"the story {random_text(rng, 5)}" for _ in range(200)]
    docs_df = documents(
        spark, ["ask ZYXWELL", *pii_texts, *duplicates, *background_texts]
    )
    sanitiser = Sanitiser(docs_df, DisclosurePolicy(everywhere=everywhere))

    disclosures = dict(shown(sanitiser.disclosures, "term disclosure"))
    assert disclosures["stonemason"] == 1 and disclosures["the"] < 0.02
    assert disclosures["zyxwell"] == pytest.approx(
        math.log(214 / 7) / math.log(214 / 6)
    )

    original = "Zyxwell, the stonemason: z@example.org"
    redacted = "[REMOVED], the sto*: [EMAIL]"
    assert [text for _, text in shown(sanitiser.documents())] == [
        "ask [REMOVED]" if everywhere else "ask ZYXWELL",
        *(text.replace(original, redacted) for text in pii_texts),
        *["one rare wording [EMAIL]"] * 6,
        *background_texts,
    ]


def test_masks_listed_entity_and_generalises_related_terms_by_taxonomy(spark):
    rng = random.Random(3)
    spellings = ["Zoë Q. Vex", "ZOË  Q.\nVEX"] * 3
    prefixes = [random_text(rng, 3) for _ in spellings]
    pii_texts = [
        f"{prefix} {name} luthier Quorvale"
        for prefix, name in zip(prefixes, spellings, strict=True)
    ]
    background_texts = [
        "Zoë Qx Vex",
        "Zoë Q. Vexing",
        *(f"baker {random_text(rng, 5)}" for _ in range(100)),
    ]
    policy = DisclosurePolicy(
        detectors=[build_phrase_detector("name", ["Q. Vex", "zoë q. vex", " "])],
        taxonomy={"trade": ["Luthier", "baker"], "town": ["quorvale"], "unused": []},
    )
    sanitiser = Sanitiser(documents(spark, [*pii_texts, *background_texts]), policy)

    # "trade" is a common category, but "town" occurs for only one person and would identify them.
    expected = [f"{prefix} [NAME] [TRADE] [REMOVED]" for prefix in prefixes]
    assert [text for _, text in shown(sanitiser.documents())] == [
        *expected,
        *background_texts,
    ]
    kinds = [span.kind for span in sanitiser.spans().filter("doc_id = 0").first().spans]
    assert kinds == ["name", "generalised", "removed"]
    with pytest.raises(ValueError, match="no phrase"):
        build_phrase_detector("name", [""])


def test_redacts_rare_entities_and_repeated_signatures(spark):
    filler = "and so on " * 4
    rare_entity_texts = [
        "ask Quorvale q@example.org",
        "ask Vexley v@example.org",
        "so Vexley v@example.org",
    ]
    signed_texts = [f"{'ask ' * n}{filler}Zyxwell z@example.org" for n in range(20)]
    background_texts = [f"ask {filler}{n}" for n in range(1200)]
    texts = [*rare_entity_texts, *signed_texts, *background_texts]
    expected = [
        re.sub("Quorvale|Vexley|Zyxwell", "[REMOVED]", reference_mask(text))
        for text in texts
    ]
    assert [
        text for _, text in shown(Sanitiser(documents(spark, texts)).documents())
    ] == expected


def test_redacts_name_far_from_cooccurring_email_address(spark):
    pii_texts = [f"Dear Zyxwell, {'and so on ' * n}z@example.org" for n in range(5, 11)]
    background_texts = [f"Dear {n}, and so on" for n in range(100)]
    sanitiser = Sanitiser(documents(spark, [*pii_texts, *background_texts]))
    expected = [
        reference_mask(text).replace("Zyxwell", "[REMOVED]") for text in pii_texts
    ]
    assert [text for _, text in shown(sanitiser.documents())] == [
        *expected,
        *background_texts,
    ]
    assert dict(shown(sanitiser.disclosures, "term disclosure"))["zyxwell"] == 1


def test_handles_empty_input(spark):
    assert Sanitiser(documents(spark, [])).documents().collect() == []
