"""Cleansing rules for keys, codes and labels. Only U+0020 counts as a space; tabs and no-break spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def match_key(text: Column | str) -> Column:
    """Normalize a key for comparison: uppercase it and trim trailing spaces. Leading spaces are significant."""
    return F.upper(F.rtrim(text))


def report_label(text: Column | str) -> Column:
    """Normalize a label's case and trailing spaces for grouping in reports. Null becomes ``N/A``."""
    return F.coalesce(match_key(text), F.lit(UNKNOWN.upper()))


def decode(
    code: Column | str, labels: Mapping[str, str], keep_unmapped: bool = False
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces.

    Null and unmapped codes become ``n/a``. With ``keep_unmapped``, unmapped codes are trimmed and kept instead.
    """
    map_entries = [
        F.lit(text) for key, label in labels.items() for text in (key.upper(), label)
    ]
    trimmed = F.trim(code)
    label = F.try_element_at(F.create_map(*map_entries), F.upper(trimmed))
    fallbacks = [trimmed] if keep_unmapped else []
    return F.coalesce(label, *fallbacks, F.lit(UNKNOWN))


def prefer(primary: Column, fallback: Column) -> Column:
    """Return ``primary`` unless it is null or ``n/a``, otherwise ``fallback``, defaulting to ``n/a``."""
    return F.coalesce(F.nullif(primary, F.lit(UNKNOWN)), fallback, F.lit(UNKNOWN))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, ignoring case."""
    has_prefix = F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)


def remove_text(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def is_padded(text: Column) -> Column:
    """Check whether a value starts or ends with a space. Return null for null input."""
    return text.startswith(" ") | text.endswith(" ")


def padded_side(text: Column) -> Column:
    """Classify padding as ``leading``, ``trailing`` or ``both``. Return null for unpadded values."""
    leading = text.startswith(" ")
    trailing = text.endswith(" ")
    return (
        F.when(leading & trailing, "both")
        .when(leading, "leading")
        .when(trailing, "trailing")
    )
