"""Command-line entry point: land feeds from a broker or a message folder.

    spark-submit roadlake/cli.py --root s3a://bucket/telemetry --kafka broker:9092
    spark-submit roadlake/cli.py --root /data/lake --messages /data/export --feeds vehicle gps

Each feed lands in ``<root>/data/<topic>`` with its checkpoint in
``<root>/checkpoints/<topic>``.  All feeds run in one session until every one has
ended; if one fails, the others are stopped and the command fails.  Without
``--available-now`` the streams run until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadlake.feeds import FEEDS, feeds_from_registry
from roadlake.session import configure
from roadlake.sources.transport import KafkaTransport, MessageTable
from roadlake.streaming.ingest import run_feeds


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roadlake", description="Land telemetry feeds as Parquet tables.")
    parser.add_argument("--root", required=True, help="folder for data/<topic> and checkpoints/<topic>")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    source.add_argument("--messages", help="folder of Parquet message files (offline)")
    parser.add_argument("--messages-glob", help="file name pattern within --messages")
    parser.add_argument("--registry", help="Parquet feed registry (feed, topic, schema_ddl, ...)")
    parser.add_argument("--feeds", nargs="*", help="feed names to land (default: all)")
    parser.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    parser.add_argument("--batch-limit", type=int, help="files or offsets per micro-batch")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = configure(spark or SparkSession.builder.appName("roadlake-ingest").getOrCreate())
    transport = (KafkaTransport(args.kafka) if args.kafka
                 else MessageTable(args.messages.rstrip("/"), args.messages_glob))
    feeds = feeds_from_registry(spark.read.parquet(args.registry)) if args.registry else list(FEEDS.values())
    if args.feeds:
        unknown = set(args.feeds) - {f.name for f in feeds}
        if unknown:
            raise SystemExit(f"unknown feeds: {sorted(unknown)}")
        feeds = [f for f in feeds if f.name in args.feeds]
    trigger = {"availableNow": True} if args.available_now else None
    options = transport.batch_limit(args.batch_limit) if args.batch_limit else None
    return run_feeds(spark, transport, args.root, feeds, trigger, options)


if __name__ == "__main__":
    main()
