"""Map customer value segments to ordinal value and share-of-wallet tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each customer value model segment code to (value tier, share-of-wallet tier).
SEGMENT_TIERS = {
    "HVHIGH": (4, 4),
    "HVMED": (4, 2.5),
    "MVHIGH": (3, 4),
    "MVMEDA": (3, 3),
    "MVMEDB": (3, 2),
    "LVHFA": (2, 4),
    "LVHFB": (2, 2.5),
    "LVLF": (1, 4),
    "LVLFB": (1, 2.5),
    "LOW": (2.5, 1),
    "LAPSED": (0, 2.5),
    "INACTIVE": (0, 1),
}
TIER_COLUMNS = ("cvm_value", "cvm_sow")


def segment_tiers(column: str = "cvm") -> dict[str, Column]:
    """Return the `cvm_value` and `cvm_sow` columns for a segment code; both are null for unknown codes."""
    tiers = {}
    for index, name in enumerate(TIER_COLUMNS):
        cases = " ".join(
            f"WHEN '{code}' THEN {t[index]}D" for code, t in SEGMENT_TIERS.items()
        )
        tiers[name] = F.expr(f"CASE {column} {cases} END")
    return tiers


def is_known_segment(column: str = "cvm") -> Column:
    """Return whether the segment code is in `SEGMENT_TIERS`."""
    return F.col(column).isin(*SEGMENT_TIERS)
