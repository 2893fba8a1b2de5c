"""Expressions for parsing numbers and units from free text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a number in free text: ASCII digits with an optional minus sign and decimal point.
NUMBER_PATTERN = r"-?[0-9]*[.]?[0-9]+"


def extract_number_text(text: Column | str) -> Column:
    """Extract the first number in the text as a string, or null if there is none."""
    return F.regexp_substr(text, F.lit(NUMBER_PATTERN))


def first_number(text: Column | str) -> Column:
    """Extract the first number in the text as a double, or null if there is none.

    Units are dropped, not converted, and separators are not supported: ``3-5 days`` gives 3,
    ``2 weeks`` 2 and ``1,200 mg`` 1. See :func:`localized_number` for the last case.
    """
    return extract_number_text(text).cast("double")


def localized_number(text: Column | str, decimal_mark: Column) -> Column:
    """Extract the first number in the text using ``decimal_mark``, which may vary by row.

    The thousands separator is a dot if the mark is ``,``, and a comma for any other mark or null.
    """
    with_decimal_comma = F.translate(text, ",.", ".")
    with_decimal_point = F.translate(text, ",", "")
    return first_number(
        F.when(decimal_mark == ",", with_decimal_comma).otherwise(with_decimal_point)
    )


def is_unparseable(text: Column) -> Column:
    """Return whether the text is non-null but has no number. Never null; cheaper than parsing."""
    return text.isNotNull() & ~text.rlike("[0-9]")


def could_start_number(text: Column) -> Column:
    """Prefilter text to avoid running a regex on words: spaces, signs and digits sort before ``:``."""
    return text < ":"


def is_bare_number(text: Column) -> Column:
    """Return whether the text is exactly one number, ignoring leading and trailing spaces."""
    return could_start_number(text) & text.rlike(rf"\A *+(?>{NUMBER_PATTERN}) *+\z")


def has_unit(text: Column, units: Sequence[str]) -> Column:
    """Return whether one of the units follows a digit: true for ``100MG``, false for ``Sunday``."""
    if isinstance(units, str) or not units or not all(units):
        raise ValueError(f"Give the units as a list of non-empty words, not {units!r}.")
    return text.rlike(rf"[0-9] *+(?iu:{'|'.join(map(re.escape, units))})")


def extract_unit(text: Column | str) -> Column:
    """Extract the first word after the first number, lowercased, or ``''`` if there is none."""
    return F.lower(F.regexp_extract(text, NUMBER_PATTERN + r"\P{L}*+(\p{L}*+)", 1))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to a multiple of ``step``, as a bigint."""
    return F.try_multiply(F.floor(value / step), F.lit(step))
