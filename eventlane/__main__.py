"""Command-line entry point, for ``spark-submit`` or ``python -m eventlane``.

    ingest   topic -> decoded JSON-lines landing folder (streaming)
    deliver  landing folder -> object store (streaming)
    produce  a table of device readings -> topic
    report   one job of eventlane.plans.queries over a folder of tables,
             written as Parquet
    reconcile / orphans / checkpoint-state
             audits of live landing folders, object stores and checkpoints,
             written as Parquet

Streaming commands run until stopped, or, with ``--trigger available-now``,
process what is there and exit. The session comes from ``spark-submit`` (or a
local one when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventlane.operators import checkpoints, delivery
from eventlane.operators import produce as producing
from eventlane.sources import landing
from eventlane.sources.topic import Topic, publish
from eventlane.streaming import jobs
from eventlane.streaming.ingest import MAX_RECORDS_PER_FILE, ingest


def _topic(args) -> Topic:
    if args.bootstrap:
        return Topic(args.topic, kafka={"kafka.bootstrap.servers": args.bootstrap})
    if not args.offline_topic:
        raise SystemExit("give --bootstrap (Kafka) or --offline-topic (Parquet folder)")
    return Topic(args.topic, path=args.offline_topic)


def _add_topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--topic", default="device-events")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers")
    p.add_argument("--offline-topic", help="folder of Parquet records in Kafka's record shape")


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="eventlane", description=__doc__.split("\n\n")[0])
    sub = root.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="land topic records as decoded JSON lines")
    _add_topic_args(p)
    p.add_argument("--landing", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="30 seconds")
    p.add_argument("--starting", default="latest", choices=["latest", "earliest"])
    p.add_argument("--max-records-per-file", type=int, default=MAX_RECORDS_PER_FILE)

    p = sub.add_parser("deliver", help="copy committed landed files to an object store")
    p.add_argument("--landing", required=True)
    p.add_argument("--dest", required=True, help="pyarrow.fs URI or http(s) object store URL")
    p.add_argument("--manifest", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--container", default="device-landing")
    p.add_argument("--token-file", help="file holding the object store token")
    p.add_argument("--trigger", default="30 seconds")

    p = sub.add_parser("produce", help="publish device readings as event messages")
    _add_topic_args(p)
    p.add_argument("--readings", required=True, help="Parquet table of device readings")
    p.add_argument("--key", default="constant", choices=["constant", "device"])
    p.add_argument("--partitions", type=int, default=1, help="offline topic partitions")

    p = sub.add_parser("reconcile", help="committed landed files against an object store container")
    p.add_argument("--landing", required=True)
    p.add_argument("--dest", required=True, help="file-system URI of the object store")
    p.add_argument("--container", default="device-landing")
    p.add_argument("--out", required=True)

    p = sub.add_parser("orphans", help="data files of a landing folder that no commit names")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("checkpoint-state", help="committed and pending batches of stopped queries")
    p.add_argument("checkpoints", nargs="+")
    p.add_argument("--out", required=True)

    p = sub.add_parser("report", help="run one job over a folder of tables")
    p.add_argument("job")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    return root


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or (
        SparkSession.builder.appName(f"eventlane-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    )

    if args.command == "ingest":
        query = ingest(
            spark,
            _topic(args),
            args.landing,
            args.checkpoint,
            trigger=args.trigger,
            starting=args.starting,
            max_records_per_file=args.max_records_per_file,
        )
        query.awaitTermination()
    elif args.command == "deliver":
        token = None
        if args.token_file:
            with open(args.token_file, encoding="utf-8") as f:
                token = f.read().strip()
        query = jobs.deliver(
            landing.landed_file_stream(spark, args.landing),
            args.dest,
            args.manifest,
            args.checkpoint,
            container=args.container,
            token=token,
            trigger=args.trigger,
        )
        query.awaitTermination()
    elif args.command == "produce":
        readings = spark.read.parquet(args.readings)
        publish(producing.reading_messages(readings, key=args.key), _topic(args), partitions=args.partitions)
    elif args.command == "reconcile":
        files = landing.committed_files(landing.list_folder(spark, args.landing))
        objects = delivery.list_container(spark, args.dest, args.container)
        delivery.reconcile(files, objects, args.container).write.parquet(args.out)
    elif args.command == "orphans":
        landing.orphan_files(landing.list_folder(spark, args.landing)).write.parquet(args.out)
    elif args.command == "checkpoint-state":
        checkpoints.checkpoint_state(checkpoints.list_checkpoints(spark, args.checkpoints)).write.parquet(args.out)
    elif args.command == "report":
        from eventlane.plans import queries

        job = getattr(queries, args.job, None)
        if job is None or args.job.startswith("_"):
            raise SystemExit(f"unknown job {args.job!r}")
        job(spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
