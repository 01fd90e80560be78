"""Feature extraction for PII candidates, based on their format and surrounding context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.llm.columns import count_matches
from basketlift.llm.pii.candidates import KINDS
from basketlift.llm.pii.checksums import iban_remainder, luhn_remainder

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers and codes.
_PII_KEYWORDS = {
    "email": r"e-?mail|mail|write|contact|courriel|correo",
    "ip": r"ip|ipv6|address|host|server|client",
    "card": r"card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": r"phone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono",
    "iban": r"iban|account|transfer|compte|konto|cuenta",
    "national_id": r"ssn|social security|taxpayer",
    "secret": r"passw(?:or)?d|pwd|token|secret|key|bearer|passwort|mot de passe|contraseña",
}
_NON_PII_KEYWORDS = r"order|invoice|isbn|version|build|commit|sha\d*|md5|checksum|tracking|sku|item|total|id"
_NEARBY_KEYWORD_TEMPLATE = r"(?iu)(?<!\p{{L}})(?:{})(?!\p{{L}})[^\n0-9]{{0,12}}$"

# Minimum and maximum digit count for each numeric kind.
_DIGIT_COUNT_RANGES = {
    "card": (13, 19),
    "phone": (7, 15),
    "iban": (10, 32),
    "national_id": (9, 9),
}
_COUNT_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", ":", "/", "_", "[0-9]+")
_FORMAT_PATTERNS = (
    r"^[+(]",
    r"^0",
    r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    r"^\p{XDigit}++$",
    r"^(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{1,2}[./-][0-9]{2}[./-][0-9]{4})(?![0-9])",
    r"^[12][0-9]{3}[ /-][12][0-9]{3}(?![0-9])",
    r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    r"^(?:\+?1[ .-]?)?\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\[\.\]|$)){4}$",
    r"^\p{XDigit}{4}:.*:",
    r"^(?:A[KS]IA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ)",
    r"(?i)@|[\[({]at[\])}]|dot[\])} ]",
    r"(?i)\.(?:png|jpe?g|gif|svg|webp)$",
    r"^[A-Za-z_.]++(?:[\[(].*[\])])?\.?$|^\$\{",
)
_LEFT_CONTEXT_PATTERNS = (r"""[=:] ?["']?$""", r"[\w+]$|\w[./-]$", r"[0-9)] $")
_RIGHT_CONTEXT_PATTERNS = (r"^\w|^[./-]\w", r"^ [0-9]")


def features(candidate: Column) -> Column:
    """Return a fixed-length numeric feature array for one element of `candidates`."""
    kind = candidate["kind"]
    value = candidate["value"]
    left_context = candidate["before"]
    keyword_checks = [
        F.when(
            kind == name, left_context.rlike(_NEARBY_KEYWORD_TEMPLATE.format(keywords))
        )
        for name, keywords in _PII_KEYWORDS.items()
    ]
    digit_count_checks = [
        F.when(kind == name, count_matches("[0-9]", value).between(*bounds))
        for name, bounds in _DIGIT_COUNT_RANGES.items()
    ]
    feature_columns = [
        *[kind == name for name in KINDS],
        F.length(value),
        F.coalesce(*digit_count_checks, F.lit(True)),
        *[count_matches(pattern, value) for pattern in _COUNT_PATTERNS],
        F.size(F.array_distinct(F.split(value, ""))),
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        ((kind == "card") & (luhn_remainder(value) == 0))
        | ((kind == "iban") & (iban_remainder(value) == 1)),
        F.coalesce(*keyword_checks),
        left_context.rlike(_NEARBY_KEYWORD_TEMPLATE.format(_NON_PII_KEYWORDS)),
        *[left_context.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS],
        *[candidate["after"].rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS],
    ]
    return F.array(*[feature.cast("double") for feature in feature_columns])
