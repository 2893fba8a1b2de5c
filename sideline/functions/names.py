"""Column name standardization: trim, lowercase, and replace each run of whitespace with ``_``.

Punctuation and accents are preserved, so ``Played (min.)`` becomes ``played_(min.)``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def standard_name(name: str) -> str:
    """Standardize a single column name."""
    return re.sub(_WHITESPACE_PATTERN, " ", name).strip(" ").replace(" ", "_").lower()


def standardize_name_expr(header_field: Column) -> Column:
    """Standardize names stored as column values, such as headers read from many files."""
    trimmed = F.trim(F.regexp_replace(header_field, _WHITESPACE_PATTERN, " "))
    return F.lower(F.translate(trimmed, " ", "_"))


def standardize_names(names: Sequence[str]) -> list[str]:
    """Standardize a list of column names. Raises ``ValueError`` if any of them collide."""
    originals_by_name = defaultdict(list)
    for name in names:
        originals_by_name[standard_name(name)].append(name)
    collisions = {
        name: originals
        for name, originals in originals_by_name.items()
        if len(originals) > 1
    }
    if collisions:
        raise ValueError(f"Column names collide once standardized: {collisions}")
    return list(originals_by_name)
