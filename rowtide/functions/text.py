"""String helpers that match the source database's comparison semantics."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z; Spark's `lower` would also convert non-ASCII letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return a binary SHA-256 hash, so strings can be compared without shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = (F.when(conditions[name], name) for name in sorted(conditions))
    return F.array_compact(F.array(*names))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`{}`".format(name.replace("`", "``"))
