"""Executor-side helper: split ranking CSV files into records bound by header name.

Only the standard library and pandas are used, and the module is shipped to the
Python workers by value, so executors need nothing but PySpark installed.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# Fields taken from each record, by header name.
RANKING_FIELDS = ["rank", "item", "repo_name", "repo_url", "stars", "language", "description"]
COLUMNS = ["sha", "path", "record"] + RANKING_FIELDS
#: Records handed on at once, so that long files take no more memory than their own text.
RECORDS_PER_BATCH = 10_000


def file_records(content: str) -> Iterator[list]:
    """Records of one CSV text as lists of the ranking fields (None when a column is absent).

    Quoted fields may hold commas, line breaks and doubled quotes; blank lines and a
    final line break add no record.  A file whose header lacks repo_url yields nothing.
    """
    reader = csv.reader(io.StringIO(content, newline=""))
    header = next(reader, None)
    if not header or "repo_url" not in header:
        return
    index = {name: header.index(name) for name in RANKING_FIELDS if name in header}
    for fields in reader:
        if not fields:
            continue
        yield [fields[index[n]] if n in index and index[n] < len(fields) else None
               for n in RANKING_FIELDS]


def parse_ranking_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (sha, path, content) rows in, one row per record out."""
    csv.field_size_limit(sys.maxsize)  # a description may be of any length
    out = []
    for batch in batches:
        for sha, path, content in zip(batch["sha"], batch["path"], batch["content"]):
            if content is None:
                continue
            for ordinal, fields in enumerate(file_records(content), start=1):
                out.append([sha, path, ordinal, *fields])
                if len(out) == RECORDS_PER_BATCH:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out = []
    yield pd.DataFrame(out, columns=COLUMNS)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
