"""High-recall generators of candidate PII spans.

Every pattern runs in linear time and constant stack space on any input: long repetitions use possessive
quantifiers, and a lookbehind prevents a failed match from being retried at the next character.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.llm.columns import let, running
from basketlift.llm.pii.checksums import extract_digits, luhn_remainder

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")

_CONTEXT_CHARS = 40
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidates of one PII kind.

    It only runs on texts that contain one of the substrings in `needs`. If a `proof` validator is set, valid
    matches become base spans, which are redacted regardless of the model score, and the rest are dropped.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = tuple("0123456789")
    proof: Callable[[Column], Column] | None = None


def _always_valid(value: Column) -> Column:
    return F.lit(True)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & (
        luhn_remainder(value) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        proof=_always_valid,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", proof=_is_ip
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", proof=_is_card),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", needs=("+",), proof=_is_phone
    ),
    # Email addresses that are obfuscated ("at", "dot") or contain non-ASCII letters.
    CandidateGenerator(
        "email",
        r"(?i)(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+(?:@| @ | ?[\[({]at[\])}] ?| at )"
        r"(?:[\p{L}0-9-]{1,63}+(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )){1,8}\p{L}{2,24}+",
        needs=(
            "@",
            "at]",
            "at)",
            "at}",
            "AT]",
            "AT)",
            "dot]",
            "dot)",
            " dot ",
            " DOT ",
        ),
    ),
    # IPv4 addresses, including defanged ones with bracketed dots, and IPv6.
    CandidateGenerator(
        "ip", r"(?<![0-9])(?:[0-9]{1,3}+(?:\.|\[\.\])){3}[0-9]{1,3}+(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        needs=(":",),
    ),
    # Card numbers in all common lengths and groupings, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}+\1[0-9]{4,5}+(?:\1[0-9]{4})?)(?![0-9])",
    ),
    # North American phone numbers, and any other sequence of digit groups.
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?=[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6})"
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]{1,12}+(?:[ ./-][0-9]{2,8}+){0,4}(?!\w)",
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    # Long tokens containing a digit, AWS access key IDs, and values in key-value assignments.
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
    ),
    CandidateGenerator("secret", r"A[KS]IA[A-Z0-9]{16}(?!\w)", needs=("AKIA", "ASIA")),
    CandidateGenerator(
        "secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;&]{6,}+""", needs=("=", ":")
    ),
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text.

    Each span has a `kind`, `start` and `end` offsets in code points, a `value`, the `before` and `after` context
    (truncated at the same generator's adjacent matches), and a `base` flag that marks base spans.
    """

    def find_matches(generator: CandidateGenerator, passes_prefilter: Column) -> Column:
        def build_match_struct(values: Column) -> Column:
            fields = F.struct(
                F.lit(generator.kind).alias("kind"),
                values.alias("values"),
                F.lit(generator.proof is not None).alias("base"),
                F.transform(values, generator.proof or _always_valid).alias("passed"),
                F.split(text, generator.pattern).alias("gaps"),
            )
            return F.when(F.size(values) > 0, fields)

        return F.when(
            passes_prefilter,
            let(
                F.regexp_extract_all(text, F.lit(generator.pattern), 0),
                build_match_struct,
            ),
        )

    prefilters = sorted({generator.needs for generator in CANDIDATE_GENERATORS})
    prefilter_flags = F.array(
        *[
            F.exists(
                F.lit(list(substrings)), lambda substring: text.contains(substring)
            )
            for substrings in prefilters
        ]
    )
    matches_by_generator = let(
        prefilter_flags,
        lambda flags: F.array(
            *[
                find_matches(gen, flags[prefilters.index(gen.needs)])
                for gen in CANDIDATE_GENERATORS
            ]
        ),
    )
    return F.flatten(F.transform(F.filter(matches_by_generator, F.isnotnull), _located))


def _located(found: Column) -> Column:
    """Convert one generator's valid matches to spans, deriving offsets from cumulative gap and match lengths."""
    values, gaps = found["values"], found["gaps"]

    def build_spans(ends: Column) -> Column:
        def build_span(value: Column, index: Column) -> Column:
            return F.struct(
                found["kind"].alias("kind"),
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                value.alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                found["base"].alias("base"),
            )

        return F.filter(
            F.transform(values, build_span), lambda _, index: found["passed"][index]
        )

    offset_deltas = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return let(running(offset_deltas, operator.add), build_spans)
