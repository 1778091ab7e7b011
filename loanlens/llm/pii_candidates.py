"""Candidate span generation and feature extraction for PII detection.

All expressions are row-level and run in near-linear time in the text length, regardless of the
number of matches. Patterns match only from the start of a character run and use possessive
quantifiers, so long runs cause neither quadratic backtracking nor deep recursion.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from loanlens.functions.columns import alias_columns, translate_code
from loanlens.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id")

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "paid with"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "social insurance", "taxpayer"),
}
NON_PII_CUES = (
    *("order", "invoice", "serial", "version", "build", "isbn"),
    *("ticket", "tracking", "sku", "part", "ref", "total"),
)

_CONTEXT_CHARS = 28
_DIGIT, _AT = "[0-9]", "@"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a value's digits modulo 10, which is zero for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(reverse(value), lit(_DIGIT), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & (luhn_remainder(value) == 0)


def _has_valid_octets(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost non-overlapping matches of `pattern`, optionally filtered by `accepts`.

    `needs` is a much cheaper prefilter regex that must occur in every match.
    """

    kind: str
    needs: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def propose(self, text: Column) -> Column:
        """Return an array of (kind, start, end, value, before, after) with code point offsets."""

        def locate_matches(parts: Column) -> Column:
            values, gaps = parts["values"], parts["gaps"]

            def build_candidate(end: Column, i: Column) -> Column:
                fields = {
                    "kind": lit(self.kind),
                    "start": end - length(values[i]),
                    "end": end,
                    "value": values[i],
                    "before": substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS),
                    "after": substring(gaps[i + 1], 1, _CONTEXT_CHARS),
                }
                return struct(*alias_columns(fields))

            lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(prefix_scan(lengths, operator.add), build_candidate)

        matches = regexp_extract_all(text, lit(self.pattern), 0).alias("values")
        candidates = let(
            struct(matches, split(text, self.pattern).alias("gaps")), locate_matches
        )
        if self.accepts:
            candidates = F.filter(
                candidates, lambda match: self.accepts(match["value"])
            )
        return when(text.rlike(self.needs), candidates).otherwise(array())


# These matches are always treated as PII, regardless of the model's score.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)

# These patterns are deliberately permissive and overlap; the model filters out false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    ),
    CandidateGenerator(
        "email",
        r"[\[({ ](?i:at[\])}]|dot )",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[({]at[\])}] ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}"
    ),
    CandidateGenerator("card", _DIGIT, r"(?<![0-9])[0-9]{13,19}"),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9-])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4})",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![0-9])[+0][0-9](?:[ .-]?[0-9]){7,13}(?![0-9])"
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        r"(?<![0-9])[0-9]{3}([ -]?)(?:[0-9]{2}\1[0-9]{4}|[0-9]{3}\1[0-9]{3})",
    ),
)


def _contains_cue(context: Column, cues: tuple[str, ...]) -> Column:
    return context.rlike(rf"(?iu)\b(?:{'|'.join(cues)})\b")


def features(candidate: Column) -> Column:
    """Return a struct of numeric features describing a candidate's format and context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    feature_cols = {f"is_{name}": kind == name for name in KINDS} | {
        "length": length(value),
        "digits": length(_extract_digits(value)),
        "groups": regexp_count(value, lit(r"[\p{L}\p{N}]+")),
        "verified": translate_code(
            kind,
            {
                "email": value.rlike(r"(?i)(?:\.|dot\W{1,2})\p{L}{2,}$"),
                "ip": _has_valid_octets(value) | value.rlike(r"^\p{XDigit}{4}:"),
                "card": value.rlike("^[2-6]") & (luhn_remainder(value) == 0),
                "phone": value.rlike(
                    r"^\+|^0[1-9]\d{0,3} |\(|\d{3}([.-])\d{3}\1\d{4}$"
                ),
                "national_id": value.rlike("^(?!000|666|9)[0-9]{3}-[0-9]{2}-"),
            },
            False,
        ),
        "international": value.startswith("+"),
        "bracketed": value.rlike(r"[\[({]"),
        "dotted": value.contains("."),
        "dashed": value.contains("-"),
        "spaced": value.contains(" "),
        "glued_before": before.rlike(r"(?:[\p{L}\p{N}_$€£#+]|[0-9][.,:/-])\z"),
        "glued_after": after.rlike(r"^(?:[\p{L}\p{N}_]|[.,/-][0-9])"),
        "number_before": before.rlike(r"[0-9)] \z"),
        "number_after": after.rlike("^ [0-9]"),
        "announced": translate_code(
            kind, {k: _contains_cue(before, CUES[k]) for k in KINDS}, False
        ),
        "impersonal": _contains_cue(before, NON_PII_CUES),
        "unit_after": after.rlike(r"(?i)^ ?(?:usd|eur|cad|dollars|bytes|km|kg|ms)\b"),
    }
    return struct(
        *(column.cast("double").alias(name) for name, column in feature_cols.items())
    )
