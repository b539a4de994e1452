"""Run one job from the command line.

    python -m creditflow <job> <data_dir> [--out PATH] [--show N]
    python -m creditflow <stream job> <data_dir> --servers HOST:PORT --topic NAME --every "5 seconds" --job-dir PATH

The job's result is written as Parquet to PATH, or its first N rows are
printed. A stream job reads a Kafka topic if servers are given, runs until
stopped if an interval is given, and resumes from its job folder. Spark settings come from the usual places (spark-submit options,
spark-defaults.conf); set ``spark.checkpoint.dir`` to shared storage on a
cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from creditflow.plans import files, jobs, stored, streams, topic
from creditflow.plans.jobs import TOPIC
from creditflow.sources.kafka import read_topic_stream, without_repeats

_MODULES = (topic, files, stored, streams, jobs)


def available_jobs() -> dict:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def stream_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    """The arguments of a stream job that the command line sets."""
    given = {}
    if args.servers:
        given["envelopes"] = without_repeats(read_topic_stream(spark, args.servers, args.topic))
    if args.every:
        given["trigger"] = {"processingTime": args.every}
    if args.job_dir:
        given["job_dir"] = args.job_dir
    return given


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m creditflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--servers", help="Kafka servers of a stream job's topic")
    parser.add_argument("--topic", default=TOPIC, help="Kafka topic of a stream job")
    parser.add_argument("--every", help="keep a stream job running, with a batch at this interval")
    parser.add_argument("--job-dir", help="folder of a stream job's output and progress")
    args = parser.parse_args(argv)
    if (args.servers or args.every or args.job_dir) and registry[args.job].__module__ != streams.__name__:
        parser.error(f"{args.job} is not a stream job")
    spark = SparkSession.builder.appName(f"creditflow {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **stream_options(spark, args))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
