"""Package-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str | Column) -> Column:
    """Trim surrounding white space, lower-case, and fold each run of '-', '_' or '.' to '-'.

    Names that differ only in case, separators or stray spaces normalise to one value.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[-_.]+", "-")
