"""Regex-based detection of personal data (PII) in text, as column expressions."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, prefix_sums

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of `pattern` that pass the `valid` check.

    `clue` is a cheaper prefilter pattern that must match every text containing a valid match.
    `identity` normalises a match so that different spellings resolve to the same entity.
    """

    kind: str
    pattern: str
    clue: str
    identity: Callable[[Column], Column] = F.lower
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    values = F.transform(F.reverse(F.split(_extract_digits(value), "")), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", valid=_is_ipv4_address
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9][0-9\x20-]{11}",
        _extract_digits,
        _is_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        _extract_digits,
        _is_phone_number,
    ),
)


def build_phrase_detector(kind: str, phrases: Iterable[str]) -> Detector:
    """Build a detector for a curated list of entities, such as names or diagnoses.

    Phrases match on word boundaries, ignoring differences in case and whitespace. The longest match
    takes precedence.
    """
    phrase_patterns = {
        r"\s++".join(map(re.escape, phrase.split())) for phrase in phrases
    } - {""}
    if not phrase_patterns:
        raise ValueError(f"the list of the kind {kind} has no phrase")
    alternation = "|".join(
        sorted(phrase_patterns, key=lambda regex: (-len(regex), regex))
    )
    pattern = f"(?<!{_TERM_CHAR_PATTERN})(?iu:{alternation})(?!{_TERM_CHAR_PATTERN})"

    def normalise(value: Column) -> Column:
        return F.regexp_replace(F.lower(value), r"\s+", " ")

    return Detector(kind, pattern, clue=pattern, identity=normalise)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return a (value, start, end) struct for each match, with offsets in code points."""

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_sums(offset_deltas),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bind_once(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        build_spans,
    )


def extract_terms(text: Column) -> Column:
    """Extract the lowercased alphanumeric tokens from `text`."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def find_mentions(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return valid matches as (kind, start, end, entity) in detector order; empty for null text."""

    def apply_detector(detector: Detector) -> Column:
        def build_mention(match: Column) -> Column:
            entity = F.concat(
                F.lit(f"{detector.kind}:"), detector.identity(match["value"])
            )
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                entity.alias("entity"),
            )

        matches = find_match_spans(text, detector.pattern)
        valid_matches = F.filter(matches, lambda match: detector.valid(match["value"]))
        return F.when(
            text.rlike(detector.clue), F.transform(valid_matches, build_mention)
        )

    return F.flatten(F.array_compact(F.array(*map(apply_detector, detectors))))
