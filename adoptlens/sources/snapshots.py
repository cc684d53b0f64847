"""Parsers for the two snapshot archives.

Download snapshots are JSON documents ``{"last_update", "query", "rows": [{project,
download_count}, ...]}`` stored as file text.  They are parsed on the executors into
Spark's VARIANT type, so validation and unnesting stay JVM-side.

Ranking snapshots are CSV files whose column order changed over time and whose quoted
fields hold commas, doubled quotes and line breaks.  Each file is parsed with Python's
``csv`` module inside ``mapInPandas`` (one small helper per file, Arrow-batched), and
columns are bound by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptlens.sources import csv_records

SNAPSHOT_FILE = "top-packages-30d.min.json"

# Document status values.
OK = "ok"
MALFORMED = "malformed"
MISSING_ROWS = "missing_rows"
BAD_ENTRY = "bad_entry"

# Declared schema of a listed entry.
SNAPSHOT_ENTRY = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("download_count", T.LongType()),
])

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _type_of(entry: Column, key: str) -> Column:
    """Type of an entry's field as JSON holds it; NULL where the entry lacks the key."""
    return F.schema_of_variant(F.try_variant_get(entry, f"$.{key}", "variant"))


def parse_snapshot_documents(files: DataFrame) -> DataFrame:
    """Classify each snapshot document and keep its parsed entry array.

    Input columns: ``sha``, ``content`` (others pass through).  Adds ``doc`` (VARIANT),
    ``entries`` (array<variant>), ``status``, ``n_entries`` and ``named``:

    * ``malformed``     the text is not valid JSON
    * ``missing_rows``  valid JSON without a ``rows`` array
    * ``bad_entry``     an element lacks a project or an integral download_count
    * ``ok``            otherwise

    ``named`` tells whether every project is a string; a number counts as present.
    """
    parsed = files.withColumn("doc", F.try_parse_json("content")).withColumn(
        "entries", F.try_variant_get("doc", "$.rows", "array<variant>"))
    usable = F.forall("entries", lambda entry: F.coalesce(
        _type_of(entry, "project").isNotNull() & _type_of(entry, "download_count").isin(*_INTEGER_TYPES), F.lit(False)))
    named = F.forall("entries", lambda entry: F.coalesce(_type_of(entry, "project") == "STRING", F.lit(False)))
    status = (F.when(F.col("doc").isNull(), F.lit(MALFORMED))
              .when(F.col("entries").isNull(), F.lit(MISSING_ROWS))
              .when(~usable, F.lit(BAD_ENTRY))
              .otherwise(F.lit(OK)))
    return parsed.withColumns({"status": status, "named": named, "n_entries": F.size("entries").cast("long")})


def explode_entries(documents: DataFrame) -> DataFrame:
    """One row per element of ``entries``: ``position`` (1-based), ``project``, ``download_count``.

    Expects the output of :func:`parse_snapshot_documents`; other columns pass through. A document
    without entries gives one row without a position.
    """
    keep = [c for c in documents.columns if c not in ("doc", "entries", "content")]
    exploded = documents.select(*keep, "doc", F.posexplode_outer("entries").alias("pos", "entry"))
    typed = F.try_variant_get("entry", "$", SNAPSHOT_ENTRY.simpleString())
    return exploded.select(*keep, "doc", (F.col("pos") + 1).cast("long").alias("position"), typed.alias("typed")).select(
        *keep, "doc", "position", "typed.*")


# ---------------------------------------------------------------- ranking CSV files

RANKING_FIELDS = csv_records.RANKING_FIELDS

RANKING_RECORD = T.StructType(
    [T.StructField("sha", T.StringType()), T.StructField("path", T.StringType()),
     T.StructField("record", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RANKING_FIELDS])


def parse_ranking_files(files: DataFrame) -> DataFrame:
    """One row per CSV record of each ranking file, fields bound by header name.

    Input columns: ``sha``, ``path``, ``content``.  Files whose header has no
    ``repo_url`` column give no rows.  Values stay text exactly as in the field.
    """
    return files.select("sha", "path", "content").mapInPandas(
        csv_records.parse_ranking_batches, RANKING_RECORD)
