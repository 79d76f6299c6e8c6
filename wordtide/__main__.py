"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files wordtide.zip wordtide/__main__.py count_words /data/tables /data/out/counts
    python -m wordtide update_changelog /data/tables /data/out/changelog --master local[8]

The output folder must not exist yet; nothing is overwritten. Lineage cuts and
scratch tables go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wordtide import jobs
from wordtide.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables"] and name not in ("table",):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"wordtide-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
