"""Text cleaning expressions for packet exports.

White space means every Unicode white-space character (tab, newline,
no-break space, ideographic space, ...), plus the ASCII separator controls
0x1C to 0x1F that Python also treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_LEADING_OR_TRAILING = rf"(?U)^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_ANY = rf"(?U){WHITE_SPACE_CLASS}+"

# Labels that survive protocol cleaning; everything else becomes 'Other'.
KNOWN_PROTOCOLS = ("TCP", "UDP", "ICMP")


def strip_space(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, _LEADING_OR_TRAILING, "")


def remove_space(text: Column) -> Column:
    """Remove white space everywhere."""
    return F.regexp_replace(text, _ANY, "")


def parse_integer(text: Column) -> Column:
    """An optional sign and ASCII decimal digits after stripping; else null."""
    s = strip_space(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def bounded_integer(text: Column, low: int | None, high: int | None, cast: str = "int") -> Column:
    """Parse an integer and null it when it falls outside ``[low, high]``."""
    v = parse_integer(text)
    ok = F.lit(True)
    if low is not None:
        ok = ok & (v >= low)
    if high is not None:
        ok = ok & (v <= high)
    return F.when(ok, v).cast(cast)


def clean_protocol_label(text: Column) -> Column:
    """'TCP', 'UDP' or 'ICMP' after removing white space and upper-casing; else 'Other'."""
    s = F.upper(remove_space(text))
    return F.when(s.isin(*KNOWN_PROTOCOLS), s).otherwise(F.lit("Other"))


def flow_protocol_label(text: Column) -> Column:
    """Protocol as used in a flow key: stripped of white space, upper-cased.

    A missing or empty label counts as 'Other', so it becomes 'OTHER'; a
    label of only white space stays 'Other'.
    """
    raw = F.when(text.isNull() | (text == ""), F.lit("Other")).otherwise(text)
    s = F.upper(strip_space(raw))
    return F.when(s == "", F.lit("Other")).otherwise(s)
