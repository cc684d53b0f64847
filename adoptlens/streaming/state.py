"""Where an incremental job finds the state of its last run.

The state belongs to a job, the tables folder it reads and the contents of its dimension tables. A
list of the log files seen so far lies beside it. New files are added to the table that the state
holds. Where a file seen before has changed or is gone, or a dimension has changed, what was counted no
longer describes the log, so the job begins anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.session import lasting_dir, new_run_dir
from adoptlens.sources.editions import Editions
from adoptlens.sources.tables import log_files


def fingerprint(table: DataFrame) -> str:
    """A text that changes with the rows of a dimension table, whatever their order."""
    rows = table.select(F.xxhash64(*table.columns).alias("row"))
    return "-".join(map(str, rows.agg(F.count("*"), F.sum(F.col("row").cast("decimal(38,0)"))).first()))


def state_of(spark: SparkSession, job: str, tables_dir: str, log: str, dimension: DataFrame) -> str:
    """The state folder in which ``job`` counts the table ``log`` of ``tables_dir``."""
    seen = Editions(spark, lasting_dir(spark, job, tables_dir, fingerprint(dimension)))
    files = log_files(spark, tables_dir, log)
    before = seen.table("files")
    state = None
    if before is not None and before.drop("state").exceptAll(files).isEmpty():
        state = before.first()["state"]
        if files.count() == before.count():
            return state
    state = state or new_run_dir(spark, job)
    seen.publish({"files": files.withColumn("state", F.lit(state))})
    return state
