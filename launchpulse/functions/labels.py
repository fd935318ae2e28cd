"""Human-readable number labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forced units by mode name, and the automatic thresholds (largest first).
UNIT_MODES = {"thousands": (1e3, "K"), "millions": (1e6, "M"), "billions": (1e9, "B")}
AUTO_UNITS = [(1e9, "B"), (1e6, "M"), (1e3, "K")]


def _fmt(x: Column, pattern: str) -> Column:
    # format_number with a pattern rounds half-even and adds no grouping.
    return F.call_function("format_number", x, F.lit(pattern))


def compact_number_label(col: Column | str, mode: str = "auto") -> Column:
    """``1250 -> 1.2K``; the unit is picked before rounding, so 999999 is ``1000.0K``."""
    v = (F.col(col) if isinstance(col, str) else col).cast("double")
    plain = _fmt(v, "0")
    if mode in UNIT_MODES:
        div, unit = UNIT_MODES[mode]
        return F.concat(_fmt(v / F.lit(div), "0.0"), F.lit(unit))
    if mode != "auto":
        return plain
    out = plain
    for div, unit in reversed(AUTO_UNITS):
        out = F.when(v >= F.lit(div), F.concat(_fmt(v / F.lit(div), "0.0"), F.lit(unit))).otherwise(out)
    return out
