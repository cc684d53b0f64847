"""Parquet tables of a folder, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, or ``path``, with the schema declared for ``name``, if any.

    Column pruning and filters in later steps are pushed into the Parquet scan.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path or table_path(tables_dir, name))


def _listed(spark: SparkSession, folder: str):
    """The entries of a folder in whatever store holds it, without hidden ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [e for e in store.listStatus(path) if e.getPath().getName()[0] not in "._"]


def _holds_parquet(spark: SparkSession, folder: str) -> bool:
    entries = _listed(spark, folder)
    return any(e.isFile() and e.getPath().getName().endswith(".parquet") for e in entries) or any(
        _holds_parquet(spark, e.getPath().toString()) for e in entries if e.isDirectory())


def find_tables(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Every table of a folder, by name, with its path.

    A table is a Parquet file, or a folder that holds some; ``.parquet`` is not part of its name.
    """
    found = {}
    for entry in _listed(spark, tables_dir):
        name, path = entry.getPath().getName(), entry.getPath().toString()
        if name.endswith(".parquet") if entry.isFile() else _holds_parquet(spark, path):
            found[name.removesuffix(".parquet")] = path
    return found


def log_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds the files of a log, and the pattern of their names.

    A log that grows is a folder ``<name>.parquet``, or files ``<name>-<suffix>.parquet`` side by side.
    A single file ``<name>.parquet`` is the whole log.
    """
    entries = {e.getPath().getName(): e for e in _listed(spark, tables_dir)}
    whole = entries.get(f"{name}.parquet")
    if whole is None:
        return tables_dir, f"{name}-*.parquet"
    return (whole.getPath().toString(), "*.parquet") if whole.isDirectory() else (tables_dir, f"{name}.parquet")


def log_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The files of a log (path, modificationTime, length), which are listed but not read."""
    folder, pattern = log_source(spark, tables_dir, name)
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
            .select("path", "modificationTime", "length"))


def read_dimension_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dimension table kept as CSV with a header (the cohort list, aliases, ...).

    Columns bind by header name and are cast to the table's declared types, so a
    reordered file still reads correctly and a file missing a column fails instead of
    shifting values.  Spaces inside values are kept: package labels may end in a space.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
                .option("escape", '"').option("mode", "FAILFAST").csv(path))
    schema = schemas.TABLES[name]
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {', '.join(missing)}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def write_dimension_parquet(df: DataFrame, path: str, name: str) -> None:
    """Mirror a dimension table to Parquet with its declared schema, replacing the old copy."""
    schema = schemas.TABLES[name]
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema]) \
      .coalesce(1).write.mode("overwrite").parquet(path)


def write_revision_log_text(log: DataFrame, path: str) -> None:
    """Export a revision log as text, one revision per line:
    ``<seq> <archive> <sha> <YYYY-MM-DD> <message as a JSON string>``.

    The message is JSON-escaped, so a message spanning lines stays on one line and
    quotes and backslashes survive; a missing field is written as ``null``.
    """
    def field(c):
        return F.coalesce(c.cast("string"), F.lit("null"))

    # to_json gives '{"m":<literal>}'; the line keeps only the JSON string literal.
    wrapped = F.to_json(F.struct(F.col("message").alias("m")), {"ignoreNullFields": "false"})
    literal = F.expr("substring(_wrapped, 6, length(_wrapped) - 6)")
    line = F.concat_ws(" ", field(F.col("seq")), field(F.col("archive")), field(F.col("sha")),
                       field(F.date_format("authored", "yyyy-MM-dd")), literal)
    (log.withColumn("_wrapped", wrapped).select(line.alias("value"))
        .write.mode("overwrite").text(path))


def read_revision_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a revision log exported by :func:`write_revision_log_text` into the
    ``revision_log`` table shape (seq, archive, sha, authored, message)."""
    parts = F.split(F.col("value"), " ", 5)

    def field(i):
        return F.nullif(parts[i], F.lit("null"))

    message = F.from_json(F.concat(F.lit('{"m":'), parts[4], F.lit("}")), "m string")["m"]
    return (spark.read.text(path).where(F.length("value") > 0)
                 .select(field(0).cast("long").alias("seq"), field(1).alias("archive"),
                         field(2).alias("sha"), F.to_date(field(3), "yyyy-MM-dd").alias("authored"),
                         message.alias("message")))


def register_tables(spark: SparkSession, tables_dir: str,
                    names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Expose each table as a temporary view so that ``spark.sql`` can query it by name.

    By default these are all tables found in the folder, known or not.
    """
    frames = {}
    for name, path in (dict.fromkeys(names) if names else find_tables(spark, tables_dir)).items():
        df = read_table(spark, tables_dir, name, path)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
