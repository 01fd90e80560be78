"""Synthetic labelled texts for training a span model when no hand-labelled data is available.

All values are fake and are generated at random from the formats below. In a format, `#` is a digit,
`N` a digit from 2 to 9, `~` a lowercase letter, `^` an uppercase letter or digit, `%` a hex digit and
`*` any letter or digit.
"""

from __future__ import annotations

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.columns import let
from basketlift.llm.pii.checksums import iban_remainder, luhn_remainder
from basketlift.llm.pii.model import MAX_TRAINING_TEXTS

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "N": digits[2:],
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits[2:8],
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# Each template holds the PII kind (None for a non-PII look-alike), possible prefixes and value formats.
_VALUE_TEMPLATES = (
    (
        "email",
        ["", "write to ", "Email: ", "contact "],
        [
            "~~~~.~~~##@~~~~~.org",
            "~~é~~@~~ü~~.de",
            "~~~~~ [at] ~~~~~ [dot] com",
            "~~~~(at)~~~~~~.net",
        ]
        + ["~~~~~~ at ~~~~~ dot com", "~~~.~~~~ @ ~~~~~.com"],
    ),
    (
        "ip",
        ["", "from IP ", "server ", "host="],
        [
            "1##.N#.#.1##",
            "N#[.]1##[.]N#[.]#",
            "2001:%%%:%%%%::%%%%:%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
        ]
        + ["2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"],
    ),
    (
        "card",
        ["", "card number ", "Visa: ", "paid by card "],
        [
            "4###############",
            "51## #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ]
        + [
            "34#############",
            "4############",
            "55##.####.####.####",
            "6011############",
        ],
    ),
    (
        "phone",
        ["", "call ", "Tel: ", "mobile "],
        [
            "+1 (N##) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ]
        + ["0N ## ## ## ##", "0N# #### ####", "+4# N## #######", "(0N) #### ####"],
    ),
    (
        "phone",
        ["call me on ", "phone: ", "Telefon ", "fax "],
        ["N#########", "0N#########", "N##-####", "0N##/######"],
    ),
    (
        "iban",
        ["", "IBAN: ", "transfer to "],
        [
            "DE00 #### #### #### #### ##",
            "FR00#######################",
            "GB00 ^^^^ #### #### #### ##",
        ]
        + ["ES00####################"],
    ),
    (
        "national_id",
        ["", "SSN ", "social security number: "],
        ["N##-##-####", "1##-##-####"],
    ),
    ("national_id", ["SSN: ", "social security no. "], ["#########", "### ## ####"]),
    (
        "secret",
        ["", "key: ", "use "],
        [
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "xoxb-##########-" + "*" * 24,
        ],
    ),
    (
        "secret",
        ["password=", "password: ", 'token = "', "api_key=", "secret: '", "Passwort: "],
        ["%" * 18, "%" * 32, "%" * 40, "*" * 24, "*" * 10, "~~~~~~##!"],
    ),
    ("secret", ["Bearer ", "the token is "], ["#" + "*" * 31, "%" * 40]),
    (
        None,
        ["", "on ", "Date: ", "from "],
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "1#/0#/20##",
            "19##-20##",
            "1#:2#:3#",
            "20##-1#-2# 1#:0#",
        ]
        + ["19## 19## 20##"],
    ),
    (
        None,
        ["", "order ", "invoice no. ", "tracking: ", "id=", "total "],
        [
            "N########",
            "N#########",
            "1############",
            "9###############",
            "N######",
            "N ### ###",
            "N#.###.###",
        ]
        + [
            "N###.#####",
            "1### #### #### ####",
            "N##-#######-#######",
            "## ## ## ## ##",
            "0.########",
        ],
    ),
    (None, ["", "ISBN "], ["978-#-##-######-#", "978##########", "0-###-#####-#"]),
    (
        None,
        ["", "version ", "build "],
        ["#.#.####.###", "#.##.#", "N#.#.9##.#", "%%:%%:%%:%%:%%:%%"],
    ),
    (
        None,
        ["", "commit ", "sha256: ", "checksum=", "id: "],
        ["%" * 40, "%" * 32, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"],
    ),
    (
        None,
        ["", "see ", "file: ", "item "],
        [
            "~~~~~/~~~~~~/20##/~~~~~",
            "~~~~~_~~~~~~_~~~~_v#",
            "~~~~~-~~~~~~-~~~~-20##",
            "~~~~é@2x.png",
        ]
        + [
            "~~~~~~ at ~~~~~~.com",
            "XK##^^^^^^^^^^",
            "~~~::add",
            "https://~~~~~.org/~~~~~~",
        ],
    ),
    (
        None,
        ["Note: ", "name=", 'mode = "', "Subject: ", "said: "],
        ["~~~~~~~", "~~~~~~~~~~", "~~~~~_~~~~", "~~~~~~#"],
    ),
    (
        None,
        ["sort key = ", "token = ", "password=", "secret: ", "api_key="],
        [
            "~~~~~~~_~~",
            "~~~~_~~~~~_~~~",
            "~~~~~[#]",
            "~~~~.~~~~~~",
            "~~~_~~~~~()",
            "${~~~~~~}",
        ],
    ),
)
_FILLER_PHRASES = [
    " and then ",
    ". ",
    ", or ",
    " ",
    ".\n",
    " est le ",
    " und die ",
    " that the ",
]
_VALUES_PER_TEXT = 2
_EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(
    spark: SparkSession, num_texts: int = MAX_TRAINING_TEXTS, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans`, each with two values (PII or not) in filler text."""

    def random_index(size: Column, *salts: Column | int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *map(F.lit, salts)), size).cast(
            "int"
        )

    def random_choice(options: Column, *salts: Column | int) -> Column:
        return options[random_index(F.size(options), *salts)]

    template_dicts = [
        dict(zip(("kind", "leads", "formats"), template))
        for template in _VALUE_TEMPLATES
    ]
    templates = _typed_literal(
        template_dicts,
        "array<struct<kind: string, leads: array<string>, formats: array<string>>>",
    )
    alphabets = _typed_literal(_PLACEHOLDER_ALPHABETS, "map<string, string>")
    fillers = F.lit(_FILLER_PHRASES)

    def extend_example(example: Column, slot: Column) -> Column:
        template = random_choice(templates, slot, 0)
        is_adjacent = F.array_contains(template["leads"], "") & (
            random_index(F.lit(3), slot, 5) == 0
        )

        def fill_placeholder(symbol: Column, index: Column) -> Column:
            options = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
            return F.substr(
                options, random_index(F.length(options), slot, 4, index) + 1, F.lit(1)
            )

        def append_value(value: Column) -> Column:
            # A third of the values that need no prefix directly follow the previous one, to cover
            # cases where pattern matches run together.
            separator = F.concat(
                random_choice(fillers, slot, 1),
                random_choice(template["leads"], slot, 2),
            )
            preceding_text = F.concat(
                example["text"], F.when(is_adjacent, " ").otherwise(separator)
            )
            start = F.length(preceding_text)
            end = F.length(preceding_text) + F.length(value)
            span = F.struct(
                template["kind"].alias("kind"), start.alias("start"), end.alias("end")
            )
            spans = F.filter(
                F.array_append(example["spans"], span), lambda s: s["kind"].isNotNull()
            )
            return F.struct(
                F.concat(preceding_text, value).alias("text"), spans.alias("spans")
            )

        raw_value = F.concat_ws(
            "",
            F.transform(
                F.split(random_choice(template["formats"], slot, 3), ""),
                fill_placeholder,
            ),
        )
        return let(
            let(raw_value, lambda value: _with_check_digits(value, template["kind"])),
            append_value,
        )

    initial_example = _typed_literal({"text": "So", "spans": []}, _EXAMPLE_SCHEMA)
    examples = spark.range(num_texts).select(
        "id",
        F.aggregate(
            F.lit(list(range(_VALUES_PER_TEXT))), initial_example, extend_example
        ).alias("example"),
    )
    return examples.select(
        F.concat("example.text", random_choice(fillers, -1)).alias("text"),
        "example.spans",
    )


def _with_check_digits(value: Column, kind: Column) -> Column:
    payload = F.left(value, F.length(value) - 1)
    card = F.concat(
        payload,
        ((10 - luhn_remainder(F.concat(payload, F.lit("0")))) % 10).cast("string"),
    )
    iban = F.overlay(value, F.format_string("%02d", 98 - iban_remainder(value)), 3)
    return F.when(kind == "card", card).when(kind == "iban", iban).otherwise(value)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
