"""Line-level, then document-level quality filtering in a single pass of SQL expressions, with no shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    split_words,
)
from basketlift.llm.tables import with_struct_fields

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>!?~^=]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|[:;]\s*+$"""
_MENU_SEPARATOR_PATTERN = r"[|›·•]| [>/»] "
_MENU_ITEM_PATTERN = (
    r"(?iu)^\W*+(?:home|menu|next|previous|back to top|skip to (?:main )?content|read more|share|search"
    r"|log ?in|sign (?:in|up)|contact us|about us|accueil|startseite|weiterlesen|inicio|leer más)\W*+$"
)
_NOTICE_PATTERN = (
    r"(?iu)all rights reserved|©|copyright (?:\(c\) )?\d{4}|licensed under|general public license"
    r"|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|uses? cookies"
    r"|enable javascript|subscribe to our|lorem ipsum"
    r"|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados"
)
# Wording typical of a notice: it addresses the reader, refers to the page or work itself, or gives a year.
_NOTICE_CONTEXT_PATTERN = (
    r"(?iu)\b(?:we|our|your?|please|accept|agree|click|copyright"
    r"|this (?:(?:web)?site|page|work|file|program|software))\b|© ?\d{4}"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and Java regex patterns for the line-level and document-level quality rules."""

    notice_chars: int = 200
    menu_item_chars: int = 30
    max_noise_share: float = 0.1
    max_lost_share: float = 1 / 3
    min_words: int = 50
    max_repeat_percent: int = 50
    notice: str = _NOTICE_PATTERN
    notice_voice: str = _NOTICE_CONTEXT_PATTERN
    menu_item: str = _MENU_ITEM_PATTERN

    def failed_rule(self, line: Column) -> Column:
        """Return the name of the first rule that a line fails, or null if it passes or is blank.

        `boilerplate`: at most `notice_chars` long and contains a `notice` phrase. Since ordinary prose may
        use the phrase too, it must also start a sentence, or the line must match `notice_voice`.
        `navigation`: a single menu item, or three or more items averaging under `menu_item_chars`.
        `punctuation`: no sentence ends in the second half of the line, or it has more than two symbols
        such as `#` and `!` and they make up over `max_noise_share` of it.
        """
        num_chars = F.length(line)
        is_menu = let(
            count_matches(_MENU_SEPARATOR_PATTERN, line) + 1,
            lambda num_items: (num_items >= 3)
            & (num_chars / num_items < self.menu_item_chars),
        )
        # A line never contains a newline, so it is a safe placeholder for each matched phrase.
        starts_sentence = F.regexp_replace(line, self.notice, "\n").rlike(
            r"(?:^|[.!?|] )\W*\n"
        )
        is_notice = line.rlike(self.notice) & (
            starts_sentence | line.rlike(self.notice_voice)
        )
        lacks_sentence_end = ~F.right(line, (num_chars / 2).cast("int") + 1).rlike(
            _SENTENCE_END_PATTERN
        )
        is_noisy = count_matches(_NOISE_PATTERN, line) > F.greatest(
            num_chars * self.max_noise_share, F.lit(2)
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when((num_chars <= self.notice_chars) & is_notice, "boilerplate")
            .when(
                is_menu
                | ((num_chars <= self.menu_item_chars) & line.rlike(self.menu_item)),
                "navigation",
            )
            .when(lacks_sentence_end | is_noisy, "punctuation")
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Remove the lines that fail a rule, then flag documents that lose too much of their text.

    Adds `clean_text`; `removed_lines`, with the zero-based index and failed rule of each; `lost_share`, the
    fraction of characters removed; and these metrics of the original text: `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in
    trigrams that occur more than once). `base_failed` flags texts that are too short or too repetitive, and
    `kept` flags those that pass both checks and lose at most `max_lost_share`.

    A null text is treated as empty: nothing is removed and it fails as too short. Rows are processed
    independently, so ids may be null or duplicated, and an empty input gives an empty result.
    """
    text = text_or_empty(text_column)

    def evaluate_document(stats: Column) -> Column:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        lost_share = 1 - F.coalesce(
            F.try_divide(F.length(line_stats["clean_text"]), F.length(text)), F.lit(1.0)
        )
        too_repetitive = (
            100 * word_stats["n_repeat_words"]
            > rules.max_repeat_percent * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < rules.min_words) | too_repetitive
        return F.struct(
            *[
                word_stats[name].alias(name)
                for name in ("n_words", "word_chars", "n_repeat_words")
            ],
            count_matches(_SYMBOL_PATTERN, text).cast("long").alias("n_symbols"),
            *[
                line_stats[name].alias(name)
                for name in ("n_dup_lines", "clean_text", "removed_lines")
            ],
            lost_share.alias("lost_share"),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        )

    doc_stats = F.struct(
        let(split_words(text), _compute_word_stats).alias("words"),
        let(
            F.split(text, "\n"), lambda lines: _evaluate_line_rules(lines, rules)
        ).alias("lines"),
    )
    return with_struct_fields(docs, let(doc_stats, evaluate_document))


def _evaluate_line_rules(lines: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("line"), let(F.trim(line), rules.failed_rule).alias("rule")
        )

    def summarize(results: Column) -> Column:
        passing_lines = F.filter(
            lines, lambda _, index: results[index]["rule"].isNull()
        )
        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        num_duplicates = let(
            non_blank_lines,
            lambda values: F.size(values) - F.size(F.array_distinct(values)),
        )
        return F.struct(
            num_duplicates.cast("long").alias("n_dup_lines"),
            F.concat_ws("\n", passing_lines).alias("clean_text"),
            F.filter(results, lambda result: result["rule"].isNotNull()).alias(
                "removed_lines"
            ),
        )

    return let(F.transform(lines, evaluate_line), summarize)


def _compute_word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_trigram_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting to make duplicates adjacent.

    Trigrams are first sorted as longs, with the hash in the high bits and the start index in the low bits.
    Only those that share a hash are then sorted as strings, so collisions cost time but not correctness.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start
    )
    hash_matches = F.array_distinct(
        _filter_duplicate_entries(hashed, lambda entry: F.shiftright(entry, 32))
    )
    repeated_starts = _filter_duplicate_entries(
        F.transform(hash_matches, unpack_entry), lambda entry: entry["phrase"]
    )["start"]
    covered_indices = F.flatten(
        F.transform(repeated_starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_indices))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries that share their `key` with another entry; some may be returned twice.

    `key` must be the leading component of the entries' sort order.
    """

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_entries) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: key(sorted_entries[i]) == key(sorted_entries[i - 1])
        )
        pairs = F.transform(
            duplicate_indices,
            lambda i: F.array(sorted_entries[i - 1], sorted_entries[i]),
        )
        return F.when(F.size(sorted_entries) > 1, F.flatten(pairs)).otherwise(F.array())

    return let(F.sort_array(entries), find_adjacent_duplicates)
