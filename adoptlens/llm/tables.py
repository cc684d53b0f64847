"""Helpers shared by the document operators: written tables, bounded broadcasts, components."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.session import new_run_dir

#: A key table of up to this many rows (about 50 MB) is sent to every task.
BROADCAST_ROWS = 2_000_000
#: Where this process stored the tables that :func:`written` returned.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def prepare(spark: SparkSession) -> None:
    """Name a checkpoint folder where the session has none, as on a single machine.

    A session with ``spark.checkpoint.dir`` keeps that folder, which all executors share.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None)
                            or tempfile.mkdtemp(prefix="documents-"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: its lineage ends there."""
    spark = df.sparkSession
    prepare(spark)
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _STORED[out] = path
    return out


def written_in_turns(spark: SparkSession, parts: Iterable[DataFrame], name: str) -> DataFrame:
    """As :func:`written`, for the rows of all ``parts``: the shuffles of one are freed before the next begins."""
    prepare(spark)
    path = new_run_dir(spark, name)
    for part in parts:
        schema = part.schema
        part.write.mode("append").parquet(path)
        del part
        free_shuffles(spark)
    out = spark.read.schema(schema).parquet(path)
    _STORED[out] = path
    return out


def release(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned in this run and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    free_shuffles(tables[0].sparkSession)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are stored by now.

    It does so when the driver's garbage collector finds their plans unused, which may be long after.
    Python's own collector has to let go of them first, and so do Spark's event queues, which hold the
    last query until another one runs.
    """
    gc.collect()
    spark.range(1).collect()
    spark._jvm.java.lang.System.gc()


def to_tasks(spark: SparkSession, value) -> Broadcast:
    """Send an object of this package to all tasks, which read it with ``pickle.loads``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def join_keys(docs: DataFrame, keys: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join documents with a table of keys without moving the texts where the keys are few.

    The keys are counted first; more than ``BROADCAST_ROWS`` of them take a shuffled join.
    """
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(keys) if few else keys, on, how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)``: (node, component), the smallest node reachable.

    Alternates two steps until nothing changes: every larger neighbour of a node, then every
    smaller one, is tied to the node's smallest neighbour. A component ends as a star around
    its smallest node after a number of rounds that grows with the logarithm of its size.
    Neighbours are never gathered: minima are aggregates, joined back to the edges.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = written(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
