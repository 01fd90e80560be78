"""Fill-in-the-middle (FIM): split a text in three and move the middle to the end to train a model to infill.

The prefix-suffix-middle (PSM) and suffix-prefix-middle (SPM) formats follow Bavarian et al. (2022). A UDF
locates the split points with a `BlockFenwickTree`, and the pieces are assembled in SQL. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import text_or_empty
from basketlift.llm.fenwick import CODE_POINT, UNITS, BlockFenwickTree
from basketlift.llm.tables import limit_arrow_batches, with_struct_fields
from basketlift.operators.salting import get_unused_column_name

PLAIN, PSM, SPM = "plain", "psm", "spm"
BLOCK_BYTES = 256

_PIECE_ORDER_BY_FORM = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start the three pieces. None may overlap another or itself, so parsing is unambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        overlaps = (
            b.startswith(a[offset:])
            for a, b in product(tokens, tokens)
            for offset in range(1, len(a))
        )
        if any(a in b for a, b in permutations(tokens, 2)) or any(overlaps):
            raise ValueError(
                "sentinels must not be empty, contain one another or overlap"
            )


def apply_fill_in_middle(
    docs_df: DataFrame,
    *,
    unit: str = CODE_POINT,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply FIM to `percent` percent of the texts, using the SPM format for `spm_percent` percent of those.

    Both split points are sampled uniformly from the text's `unit` boundaries: code points, words or lines.
    The split points and format are derived from the SHA-256 of `<seed>:<id>`, so each result is
    deterministic and independent of other rows.

    Adds `n_units`, `form` (`plain`, `psm` or `spm`), `prefix_chars` and `middle_chars` (in code points, null
    for plain rows), and `fim_text`, which `restore_text` converts back to the original. Pieces may be empty.

    Null text is treated as empty. Text that is empty or contains a sentinel stays plain. Long text is not
    truncated. A null id is hashed as an empty string, and equal ids get the same random values. The input
    may be empty.
    """
    if (
        unit not in UNITS
        or block_bytes < 1
        or not (0 <= percent <= 100 and 0 <= spm_percent <= 100)
    ):
        raise ValueError(
            f"need a unit of {UNITS}, percentages from 0 to 100 and blocks of a byte or more"
        )
    limit_arrow_batches(docs_df.sparkSession)

    @F.arrow_udf("units long, prefix long, middle long")
    def compute_piece_sizes(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        tree = BlockFenwickTree(texts.to_pylist(), unit, block_bytes)
        unit_offsets, char_offsets = tree.counts_before(tree.bounds)
        split_points = np.sort(
            [first_draw.to_numpy(), second_draw.to_numpy()]
            % (np.diff(unit_offsets) + 1),
            axis=0,
        )
        middle_starts, middle_ends = (
            tree.points_before(unit_offsets[:-1] + split) for split in split_points
        )
        sizes = [
            np.diff(unit_offsets),
            middle_starts - char_offsets[:-1],
            middle_ends - middle_starts,
        ]
        return pa.StructArray.from_arrays(sizes, ["units", "prefix", "middle"])

    text = text_or_empty(text_column)
    split_column = get_unused_column_name("cuts", docs_df)
    id_hash = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )
    draws = [
        F.conv(F.substring(id_hash, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = (
        F.when(is_plain, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    )
    split_struct = F.struct(
        compute_piece_sizes(text.cast("binary"), *draws[:2]).alias("sizes"),
        form.alias("form"),
    )
    split_df = with_struct_fields(docs_df, F.struct(split_struct.alias(split_column)))
    return with_struct_fields(
        split_df,
        _build_fim_struct(
            text, F.col(split_column).sizes, F.col(split_column).form, sentinels
        ),
    ).drop(split_column)


def restore_text(
    fim_text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the `fim_text` and `form` produced by `apply_fill_in_middle`."""

    def reassemble(order: tuple[str, ...]) -> Column:
        tokens = [getattr(sentinels, piece) for piece in order]
        pieces = {
            piece: F.substring_index(fim_text, token, -1)
            for piece, token in zip(order, tokens)
        }
        pieces |= {
            piece: F.substring_index(pieces[piece], token, 1)
            for piece, token in zip(order, tokens[1:])
        }
        return F.concat(pieces["prefix"], pieces["middle"], pieces["suffix"])

    cases = [
        F.when(form == name, reassemble(order))
        for name, order in _PIECE_ORDER_BY_FORM.items()
    ]
    return F.coalesce(*cases, fim_text)


def _build_fim_struct(
    text: Column, sizes: Column, form: Column, sentinels: Sentinels
) -> Column:
    pieces = {
        "prefix": F.left(text, sizes.prefix),
        "middle": F.substr(text, sizes.prefix + 1, sizes.middle),
        "suffix": F.substr(text, sizes.prefix + sizes.middle + 1),
    }
    tagged_pieces = {
        piece: F.concat(F.lit(getattr(sentinels, piece)), pieces[piece])
        for piece in pieces
    }
    cases = [
        F.when(form == name, F.concat(*map(tagged_pieces.get, order)))
        for name, order in _PIECE_ORDER_BY_FORM.items()
    ]
    return F.struct(
        sizes.units.alias("n_units"),
        form.alias("form"),
        F.when(form != PLAIN, sizes.prefix).alias("prefix_chars"),
        F.when(form != PLAIN, sizes.middle).alias("middle_chars"),
        F.coalesce(*cases, text).alias("fim_text"),
    )
