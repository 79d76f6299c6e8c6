"""Run every consumer group's word-count stream until stopped or failed.

    spark-submit --packages <Kafka connector>,<PostgreSQL driver> --py-files wordtide.zip wordtide/streaming/__main__.py \\
        /data/tables jdbc:postgresql://db/analytics /shared/streams

Brokers, topics, allowed lateness, word limit and sink table come from the table of
consumer groups, first positions from the commit log, and the topics' partitions
from the record archive. Checkpoints and quarantines lie under the last argument,
so a restart with the same arguments goes on where every group stopped. SIGTERM and
Ctrl-C stop the streams and print what each group read and stored; a failed
stream ends the command with an error.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import SparkSession

from wordtide.jobs import table
from wordtide.session import RECOMMENDED_CONF
from wordtide.sources.records import kafka_records
from wordtide.streaming import job, service


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with consumer_groups, committed_offsets and topic_records")
    parser.add_argument("database", help="JDBC URL of the sink database")
    parser.add_argument("folder", help="shared folder for checkpoints and quarantines")
    parser.add_argument("--group", action="append", help="run this group only; may be repeated")
    parser.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="JDBC connection property")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("wordtide-streams")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    settings = table(spark, args.tables, "consumer_groups")
    groups = [g for g in service.group_settings(settings) if not args.group or g.group_id in args.group]
    if missing := set(args.group or []) - {g.group_id for g in groups}:
        parser.error(f"no settings for {', '.join(sorted(missing))}")
    commits, partitions = table(spark, args.tables, "committed_offsets"), table(spark, args.tables, "topic_records")
    sink = job.SinkTable(args.database, properties={"stringtype": "unspecified", **dict(p.split("=", 1) for p in args.property)})
    running = service.Service(
        spark, groups, lambda g: kafka_records(spark, g.brokers, g.topics, service.kafka_offsets(g, commits, partitions)),
        lambda g: sink, args.folder)
    for s in (signal.SIGTERM, signal.SIGINT):
        signal.signal(s, lambda *_: running.stop())
    running.run()
    running.report(settings).show(len(groups), truncate=False)


if __name__ == "__main__":
    main()
