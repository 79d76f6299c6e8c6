"""What was delivered or read twice or not at all, and which words are on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import decode_text, split_words
from wordtide.operators.offsets import COMMIT_KEY
from wordtide.schemas import RECORD_KEY
from wordtide.sizing import bounded_broadcast
from wordtide.sources.files import file_lines

# Offsets looked at together when runs of missed records are found.
OFFSET_BLOCK = 1 << 16


def _n_words(text) -> F.Column:
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long")


def first_copies(records: DataFrame) -> DataFrame:
    """Each record once, as first landed: its identity, ``landed_at``, ``timestamp``, ``key`` and number of ``words``.

    Words are counted before the shuffle, so payloads stay where they are.
    """
    narrow = records.select(*RECORD_KEY, "landed_at", "timestamp", _n_words(decode_text("value")).alias("words"), "key")
    first = F.min(F.struct("landed_at", "timestamp", "words", "key")).alias("r")
    return narrow.groupBy(*RECORD_KEY).agg(first).select(*RECORD_KEY, "r.*")


def with_last_mark(rows: DataFrame) -> DataFrame:
    """``rows`` with ``last_mark``, the largest ``mark`` at or before each row's offset in its partition.

    Marks are offsets or null. They are looked up within blocks of offsets first,
    so a busy partition is never ordered in one task.
    """
    placed = rows.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    blocks = placed.groupBy("topic", "partition", "block").agg(F.max("mark").alias("last"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "block", F.max("last").over(earlier).alias("before_block"))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    return (placed.withColumn("before", F.max("mark").over(within)).join(blocks, ["topic", "partition", "block"])
            .withColumn("last_mark", F.coalesce("before", "before_block")).drop("block", "mark", "before", "before_block"))


def missed_record_ranges(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each longest run of archived records that never arrived, with what it held, to be recounted.

    Only a received record ends a run; offsets the archive lacks don't. A run is
    named by the last received offset before it.
    """
    seen = first_copies(records).join(arrivals.select(*RECORD_KEY).distinct().withColumn("received", F.lit(True)), RECORD_KEY, "left")
    return (
        with_last_mark(seen.withColumn("mark", F.when(F.col("received"), F.col("offset")))).where("received IS NULL")
        .groupBy("topic", "partition", F.coalesce("last_mark", F.lit(-1)).alias("run"))
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
             F.sum("words").alias("words"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
        .drop("run")
    )


def reread_record_ranges(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Each longest run of records that a group read equally often and more than once, with the words counted too often.

    A group reads from one commit up to the next if that is higher. A commit beyond
    the end of the log is a jump and reads nothing. The offsets of such commits cut a
    partition into pieces whose records are all read equally often, so records
    are added up by piece before the groups are looked at.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    in_order = Window.partitionBy(*COMMIT_KEY).orderBy("committed_at", "next_offset")
    reads = (commits.withColumn("start", F.lag("next_offset").over(in_order)).where("next_offset > start")
             .join(bounded_broadcast(ends), ["topic", "partition"]).where("next_offset <= end"))
    steps = (reads.select(*COMMIT_KEY, F.inline(F.array(F.struct(F.col("start").alias("mark"), F.lit(1).alias("step")),
                                                        F.struct(F.col("next_offset").alias("mark"), F.lit(-1).alias("step")))))
             .groupBy(*COMMIT_KEY, "mark").agg(F.sum("step").alias("step")))
    cuts = steps.select("topic", "partition", "mark", F.col("mark").alias("offset")).distinct()
    pieces = (with_last_mark(first_copies(records).unionByName(cuts, allowMissingColumns=True))
              .where("landed_at IS NOT NULL AND last_mark IS NOT NULL").groupBy("topic", "partition", F.col("last_mark").alias("mark"))
              .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                   F.count(F.lit(1)).alias("records"), F.sum("words").alias("words")))
    by_group = steps.select(*COMMIT_KEY).distinct().join(pieces, ["topic", "partition"])
    along = Window.partitionBy(*COMMIT_KEY).orderBy("mark")
    read = (by_group.unionByName(steps, allowMissingColumns=True).withColumn("reads", F.sum(F.coalesce("step", F.lit(0))).over(along))
            .where("records IS NOT NULL"))
    changed = F.coalesce(F.col("reads") != F.lag("reads").over(along), F.lit(True)).cast("int")
    return (read.withColumn("changed", changed).withColumn("run", F.sum("changed").over(along)).where("reads > 1")
            .groupBy(*COMMIT_KEY, "run", "reads")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
                 F.sum("words").alias("words"))
            .select(*COMMIT_KEY, "first_offset", "last_offset", "reads", "records", (F.col("words") * (F.col("reads") - 1)).alias("extra_words")))


def resent_files(files: DataFrame) -> DataFrame:
    """Producer files whose body an earlier file already had, and the lines and words each adds again.

    Bodies are compared by their SHA-256; null and empty ones are left out.
    """
    keyed = files.where("body != ''").withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    first = keyed.groupBy("digest").agg(F.min(F.struct("uploaded_at", "file_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = (keyed.join(first.where("n > 1"), "digest").where(F.col("file_id") != F.col("first.file_id"))
               .select(*files.columns, F.col("first.file_id").alias("first_file_id")))
    sizes = file_lines(repeats).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(_n_words("value")).alias("words"))
    return repeats.join(sizes, "file_id").select("file_id", "first_file_id", "topic", "uploaded_at", "lines", "words")


def trending_words(words: DataFrame, k: int = 20) -> DataFrame:
    """For each hour, up to ``k`` words whose share of all words rose most over the hour before.

    Shares are compared as whole numbers over a common denominator, so equal
    rises tie exactly; ties go by the word's code points. Hours without words in
    the hour before are left out. Spark keeps ``k`` rows per hour in each task
    before the hours are gathered.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    counts = words.select("word", hour.alias("h")).groupBy("h", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    totals = counts.groupBy("h").agg(F.sum("occurrences").alias("total"))
    before = counts.select((F.col("h") + 1).alias("h"), "word", F.col("occurrences").alias("previous"))
    totals = totals.join(totals.select((F.col("h") + 1).alias("h"), F.col("total").alias("previous_total")), "h")
    previous, wide = F.coalesce("previous", F.lit(0)), "decimal(19,0)"
    gain = F.col("occurrences").cast(wide) * F.col("previous_total").cast(wide) - previous.cast(wide) * F.col("total").cast(wide)
    best = Window.partitionBy("h").orderBy(F.desc("gain"), "word")
    return (
        counts.join(before, ["h", "word"], "left").join(totals, "h").withColumn("gain", gain).where("gain > 0")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "rank", "word", "occurrences",
                previous.alias("previous_occurrences"),
                (F.col("occurrences") / F.col("total") - previous / F.col("previous_total")).alias("rise"))
    )
