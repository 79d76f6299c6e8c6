"""Places of rows in a sorted table, counted without one task that sees a whole group.

Rows are sorted over ranges that Spark samples, and written. The ranges' counts
then say how many rows of a group lie before each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.session import fresh_dir
from wordtide.sizing import bounded_broadcast


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to a new folder beside the checkpoints, and read from there."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group by ``order``, from 0 without gaps, and the group's ``size``.

    ``group`` must not be null. Rows that tie in ``order`` follow each other as
    they come, so they should be alike in all that matters.
    """
    at = F.col("_row")
    part = F.shiftright(at, 33)  # the writing task
    laid = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    counts = laid.groupBy(group, part.alias("_part")).agg(F.count("*").alias("n"), F.min(at).alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("n").over(whole).alias("size"))
    return (laid.withColumn("_part", part).join(bounded_broadcast(starts), [group, "_part"])
            .select(*rows.columns, (at + F.col("_shift")).alias("place"), "size"))
