"""Command-line entry points: ``python -m tickline.plans.cli <job> [options]``.

Batch jobs read Parquet paths and write Parquet tables, or SQL tables over
JDBC; stream jobs run until stopped (or, with ``--available-now``, until
their input is used up) and resume from ``--checkpoint`` after a stop.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tickline.operators import clean, decode, quality, stats
from tickline.plans.lists import run_split_feed
from tickline.plans.responses import run_ingest
from tickline.schemas import ARCHIVE_TICK, ASSET_RESPONSES, FEED_LOG, LIST_RESPONSES
from tickline.session import run_dir
from tickline.sources.jdbc import jdbc_overwrite, jdbc_scan
from tickline.sources.log import TICK_TOPIC_PATTERN, kafka_source, tick_topics
from tickline.sources.tables import stream_folder
from tickline.sources.versions import replace_table
from tickline.streaming import archive, ingest, live_stats, replay
from tickline.streaming.runner import AVAILABLE_NOW


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(app).getOrCreate()


def _messages(spark, args, topics=None, ticks_only=True):
    """Messages from Kafka (``--bootstrap``) or from an offline Parquet log folder."""
    if args.bootstrap:
        options = json.loads(args.kafka_options) if args.kafka_options else None
        return kafka_source(spark, args.bootstrap, topics, None if topics else TICK_TOPIC_PATTERN, options=options)
    df = stream_folder(spark, args.log, FEED_LOG, args.max_files_per_trigger)
    if topics:
        return df.where(df.topic.isin(*topics))
    return df.where(tick_topics()) if ticks_only else df


def _trigger(args):
    return AVAILABLE_NOW if args.available_now else None


def _checkpoint(spark, args, job: str) -> str:
    """The given checkpoint, or one beside the job's output, so that a later run goes on where this one ended."""
    output = getattr(args, "log", None) or getattr(args, "table", None)
    if args.checkpoint or (output and not getattr(args, "jdbc_url", None)):
        return args.checkpoint or f"{output.rstrip('/')}-checkpoint"
    return f"{run_dir(spark, job)}/checkpoint"


def _jdbc_props(args) -> dict:
    return json.loads(args.jdbc_properties) if args.jdbc_properties else {}


def cmd_ingest(args):
    run_ingest(_session("ingest"), args.responses, args.log, args.quarantine)


def cmd_split_feed(args):
    run_split_feed(_session("split-feed"), args.responses, args.log, args.quarantine)


def cmd_ingest_stream(args):
    spark = _session("ingest-stream")
    responses = stream_folder(spark, args.responses, ASSET_RESPONSES, args.max_files_per_trigger)
    ingest.start_ingest(responses, args.log, args.quarantine, _checkpoint(spark, args, "ingest"), _trigger(args),
                        args.bootstrap).awaitTermination()


def cmd_split_feed_stream(args):
    spark = _session("split-feed-stream")
    responses = stream_folder(spark, args.responses, LIST_RESPONSES, args.max_files_per_trigger)
    ingest.start_split_feed(responses, args.log, args.quarantine, _checkpoint(spark, args, "split-feed"),
                            _trigger(args),
                            args.bootstrap).awaitTermination()


def cmd_live_stats(args):
    spark = _session("live-stats")
    messages = _messages(spark, args, topics=args.topics.split(",") if args.topics else None)
    if args.table:
        q = live_stats.start_table(messages, args.table, args.mode, _trigger(args), checkpoint=args.checkpoint)
    else:
        q = live_stats.start_console(messages, args.mode, _checkpoint(spark, args, "live-stats"), _trigger(args))
    q.awaitTermination()


def cmd_replay_stats(args):
    spark = _session("replay-stats")
    replay.start_replay(_messages(spark, args), args.table, trigger=_trigger(args)).awaitTermination()


def cmd_archive(args):
    spark = _session("archive")
    args.checkpoint = _checkpoint(spark, args, "archive")
    messages = _messages(spark, args, topics=args.topics.split(",") if args.topics else None)
    if args.legacy and args.jdbc_url:
        q = archive.start_legacy_archive_jdbc(_messages(spark, args, topics=["topic1"]), args.jdbc_url, args.table, args.checkpoint,
                                              _jdbc_props(args), not args.literal, _trigger(args), args.nan_to_null)
    elif args.legacy:
        q = archive.start_legacy_archive(_messages(spark, args, topics=["topic1"]), args.table, args.checkpoint,
                                         not args.literal, _trigger(args))
    elif args.by_position:
        q = archive.start_position_merge(messages, args.table, args.checkpoint, _trigger(args))
    elif args.jdbc_url:
        q = archive.start_archive_jdbc(messages, args.jdbc_url, args.table, args.checkpoint, _jdbc_props(args),
                                       _trigger(args), args.nan_to_null)
    else:
        q = archive.start_archive(messages, args.table, args.checkpoint, _trigger(args))
    q.awaitTermination()


def cmd_trailing_report(args):
    spark = _session("trailing-report")
    as_of = stats.now_ms() if args.as_of is None else args.as_of
    if args.jdbc_url:
        ticks = jdbc_scan(spark, args.jdbc_url, args.source, _jdbc_props(args), partition_column="timestamp",
                          lower_bound=as_of - args.lookback_ms, upper_bound=as_of, num_partitions=args.partitions)
    elif args.by_day:
        ticks = clean.clean_time_range(clean.read_clean_history(spark, args.source), as_of - args.lookback_ms, as_of)
    else:
        ticks = spark.read.schema(ARCHIVE_TICK).parquet(args.source)
    report = stats.trailing_report(ticks, as_of, args.lookback_ms)
    if args.jdbc_url:
        jdbc_overwrite(report, args.jdbc_url, args.target, _jdbc_props(args), args.nan_to_null)
    else:
        replace_table(report, args.target)


def cmd_clean_history(args):
    spark = _session("clean-history")
    clean.write_clean_history(spark.read.schema(ARCHIVE_TICK).parquet(args.source), args.target, args.files_per_day)


def cmd_dedup_archive(args):
    spark = _session("dedup-archive")
    ticks = spark.read.schema(ARCHIVE_TICK).parquet(args.source)
    quality.copies(ticks).write.mode("errorifexists").parquet(args.target)


def cmd_corrupt_messages(args):
    spark = _session("corrupt-messages")
    log = spark.read.schema(FEED_LOG).parquet(args.log).where(tick_topics())
    keep = ("topic", "partition", "offset", "timestamp", "value")
    decode.corrupt_messages(log, keep).write.mode("append").parquet(args.target)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickline")
    sub = parser.add_subparsers(dest="job", required=True)

    def stream_opts(p):
        p.add_argument("--checkpoint", required=False)
        p.add_argument("--available-now", action="store_true", help="stop when the input is used up")
        p.add_argument("--max-files-per-trigger", type=int)

    for name, fn in (("ingest", cmd_ingest), ("split-feed", cmd_split_feed),
                     ("ingest-stream", cmd_ingest_stream), ("split-feed-stream", cmd_split_feed_stream)):
        p = sub.add_parser(name)
        p.add_argument("--responses", required=True)
        p.add_argument("--log", help="Parquet log folder")
        p.add_argument("--bootstrap", help="Kafka bootstrap servers instead of a Parquet log (stream jobs)")
        p.add_argument("--quarantine", required=True)
        stream_opts(p)
        p.set_defaults(fn=fn)

    kafka_help = "JSON object of Kafka source options, such as maxOffsetsPerTrigger, startingOffsets and kafka.security.protocol"
    p = sub.add_parser("live-stats")
    p.add_argument("--log")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers instead of a Parquet log")
    p.add_argument("--kafka-options", help=kafka_help)
    p.add_argument("--topics", help="comma-separated topics; default every tick topic")
    p.add_argument("--mode", default="complete", choices=("complete", "update", "append"))
    p.add_argument("--table", help="keep results in Parquet here instead of printing them")
    stream_opts(p)
    p.set_defaults(fn=cmd_live_stats)

    p = sub.add_parser("replay-stats")
    p.add_argument("--log", required=True, help="Parquet log whose files follow each other in log time")
    p.add_argument("--table", required=True, help="folder of the results and side tables; a later run goes on there")
    p.add_argument("--available-now", action="store_true", help="stop when the input is used up")
    p.add_argument("--max-files-per-trigger", type=int)
    p.set_defaults(fn=cmd_replay_stats, bootstrap=None)

    p = sub.add_parser("archive")
    p.add_argument("--log")
    p.add_argument("--bootstrap")
    p.add_argument("--kafka-options", help=kafka_help)
    p.add_argument("--table", required=True)
    p.add_argument("--topics", help="comma-separated topics; default every tick topic")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-properties", help="JSON object of JDBC options such as user")
    p.add_argument("--nan-to-null", action="store_true", help="store NaN as null in databases without NaN")
    p.add_argument("--by-position", action="store_true", help="merge on (topic, partition, offset)")
    p.add_argument("--legacy", action="store_true", help="topic1 raw assets in the legacy schema")
    p.add_argument("--literal", action="store_true", help="with --legacy, decode names literally")
    stream_opts(p)
    p.set_defaults(fn=cmd_archive)

    p = sub.add_parser("trailing-report")
    p.add_argument("--source", required=True, help="Parquet path, or table name with --jdbc-url")
    p.add_argument("--target", required=True,
                   help="SQL table to replace, or folder of a table whose newest version the report becomes")
    p.add_argument("--as-of", type=int, help="run time in epoch ms; default now")
    p.add_argument("--lookback-ms", type=int, default=900_000)
    p.add_argument("--partitions", type=int, default=1, help="parallel JDBC reads over the report's range")
    p.add_argument("--by-day", action="store_true", help="the source is a clean history; only the days in range are read")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-properties")
    p.add_argument("--nan-to-null", action="store_true", help="store NaN as null in databases without NaN")
    p.set_defaults(fn=cmd_trailing_report)

    p = sub.add_parser("clean-history")
    p.add_argument("--source", required=True, help="the history table; it is only read")
    p.add_argument("--target", required=True, help="folder of the clean history, laid out by UTC day; a new run replaces the last result")
    p.add_argument("--files-per-day", type=int, default=clean.FILES_PER_DAY)
    p.set_defaults(fn=cmd_clean_history)

    p = sub.add_parser("dedup-archive")
    p.add_argument("--source", required=True, help="the history table; it is only read")
    p.add_argument("--target", required=True, help="new table of distinct rows with their copies")
    p.set_defaults(fn=cmd_dedup_archive)

    p = sub.add_parser("corrupt-messages")
    p.add_argument("--log", required=True)
    p.add_argument("--target", required=True)
    p.set_defaults(fn=cmd_corrupt_messages)

    args = parser.parse_args(argv)
    if "log" in args and not args.log and not getattr(args, "bootstrap", None):
        parser.error("--log or --bootstrap is required")
    if args.job in ("ingest", "split-feed") and args.bootstrap:
        parser.error(f"{args.job} writes a Parquet log only; {args.job}-stream publishes to --bootstrap")
    if args.job == "archive" and args.jdbc_url and args.by_position:
        parser.error("--by-position writes Parquet tables only, not --jdbc-url")
    args.fn(args)


if __name__ == "__main__":
    main()
