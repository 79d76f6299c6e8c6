"""Merging archive landings into one record table, each log record stored once.

Landings stream in, in landing order. Each micro-batch keeps the earliest copy
of every record identity (topic, partition, offset) within the batch, drops the
identities the table already holds, and appends the rest partitioned by topic.
The table only grows; the checkpoint makes a restart resume after the last
applied landing, and a replayed batch finds its rows already stored and adds
nothing.

The lookup of stored identities reads only the batch's topic folders and, by
Parquet statistics, only row groups whose offsets overlap the batch's, and then
keeps what lies within the batch's offsets in its own topic partition. A batch adds
as few files as its rows need, however many tasks merge it, so that the table stays
quick to list and read after many landings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.schemas import ARCHIVED_RECORD, RECORD_KEY
from wordtide.sizing import bounded_broadcast

COLUMNS = [f.name for f in ARCHIVED_RECORD]
ROWS_PER_TASK = 250_000


@dataclass
class LandingMerge:
    table_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = Window.partitionBy(*RECORD_KEY).orderBy("landed_at")
        first = batch.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy").persist()
        try:
            rows = first.count()
            if not rows:
                return
            bounds = first.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
            reach = bounds.agg(F.collect_set("topic").alias("topics"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
            try:
                stored = read_record_table(spark, self.table_dir)
            except AnalysisException as e:  # first landing: no table yet
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                new = first
            else:
                near = stored.where(F.col("topic").isin(reach.topics) & F.col("offset").between(reach.lo, reach.hi))
                near = near.join(bounded_broadcast(bounds), ["topic", "partition"]).where(F.col("offset").between(F.col("lo"), F.col("hi")))
                new = first.join(near.select(*RECORD_KEY), RECORD_KEY, "left_anti")
            new.select(*COLUMNS).repartition(-(-rows // ROWS_PER_TASK), *RECORD_KEY).write.mode("append").partitionBy("topic").parquet(self.table_dir)
        finally:
            first.unpersist()


def start_archive_merge(landings: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start merging a stream of archived records into the record table at ``table_dir``."""
    w = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(LandingMerge(table_dir))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_record_table(spark, table_dir: str) -> DataFrame:
    """The record table; the schema is given, as topic folders named like numbers would be read as numbers."""
    return spark.read.schema(ARCHIVED_RECORD).parquet(table_dir).select(*COLUMNS)
