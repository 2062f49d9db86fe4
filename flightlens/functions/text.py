"""String and number-formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around callsigns: every character a Unicode-aware strip
# treats as white space (ASCII controls 0x09-0x0D and 0x1C-0x1F, NEL, and the
# space, line and paragraph separators of category Z).
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_LEADING_OR_TRAILING_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_blank_to_null(col: Column | str) -> Column:
    """Strip all leading and trailing white space; a blank result is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_replace(c, _LEADING_OR_TRAILING_WS, ""), F.lit(""))


def fixed(col: Column | str, decimals: int) -> Column:
    """Text of a double with fixed decimals, rounded half to even on the
    exact binary value (``format_number`` with a pattern uses Java's
    ``DecimalFormat``, which rounds the exact value of the double)."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", c, F.lit(pattern))


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places the way Python's ``round`` does."""
    return fixed(col, decimals).cast("double")


def name_or_unknown(col: Column | str) -> Column:
    """Display name of an aircraft: its callsign, or UNKNOWN if null or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("UNKNOWN"))


def anomaly_summary(implied_accel: Column | str, gap: Column | str,
                    threshold: Column | str) -> Column:
    """The one-line explanation of an anomaly; it formats the stored
    (already two-decimal) evidence, so the acceleration is rounded twice."""
    return F.concat(
        F.lit("Implied acceleration "), fixed(implied_accel, 1),
        F.lit(" m/s² over "), fixed(gap, 0),
        F.lit("s exceeds the "), fixed(threshold, 1),
        F.lit(" m/s² threshold"))


def alert_line(callsign: Column | str, icao24: Column | str, summary: Column) -> Column:
    """``[ANOMALY] callsign (icao24): summary``."""
    ic = F.col(icao24) if isinstance(icao24, str) else icao24
    return F.concat(F.lit("[ANOMALY] "), name_or_unknown(callsign), F.lit(" ("), ic,
                    F.lit("): "), summary)
