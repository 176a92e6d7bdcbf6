"""Command-line entry points for the long-running jobs.

    python -m tickstream.streaming.cli symbol-average BROKERS SOURCE_TOPIC TARGET_TOPIC --work DIR
    python -m tickstream.streaming.cli overall-average BROKERS SOURCE_TOPIC TARGET_TOPIC --work DIR
    python -m tickstream.streaming.cli history-storage SOURCE_TOPIC BROKERS NAMESPACE TABLE STORE --work DIR
    python -m tickstream.streaming.cli history-compaction NAMESPACE TABLE STORE
    python -m tickstream.streaming.cli relay SOURCE_TOPIC BROKERS CHANNEL CHANNEL_HOST --work DIR
    python -m tickstream.streaming.cli watch-feed SOURCE_TOPIC BROKERS COMMANDS_DIR --work DIR

``--folder DATA_DIR`` reads a stored record table from a folder instead of
Kafka (SOURCE_TOPIC then names that table's topic). CHANNEL_HOST ``none`` keeps the relayed
records in the work folder only. ``--copy-to`` sends stored history rows to another table store too,
for instance ``format=org.apache.spark.sql.cassandra keyspace=market table=prices``.
Checkpoints and sink folders live under ``--work`` (default: the session's
``spark.checkpoint.dir``), so a restart resumes where the job stopped.
"""

from __future__ import annotations

import argparse
from functools import partial

from tickstream.operators.history import HistoryStore
from tickstream.session import build_session, work_root
from tickstream.streaming import jobs as J
from tickstream.streaming.poller import run_watch_feed
from tickstream.streaming.relay import RedisPublisher


def _source(args, topic: str, table: str) -> J.StreamSource:
    if args.folder:
        return J.StreamSource(args.folder, table=table, topic=topic)
    return J.StreamSource("kafka", topic=topic, brokers=args.brokers)


def _history(spark, args) -> HistoryStore:
    return HistoryStore(spark, f"{args.store.rstrip('/')}/{args.namespace}/{args.table}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickstream")
    parser.add_argument("--folder", help="read stored record tables from this folder")
    parser.add_argument("--work", help="folder for checkpoints and sinks")
    parser.add_argument("--every", default="5 seconds", help="trigger interval and window")
    parser.add_argument("--mode", choices=["window", "trigger"], default="window")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("symbol-average", "overall-average"):
        p = sub.add_parser(name)
        p.add_argument("brokers")
        p.add_argument("source_topic")
        p.add_argument("target_topic")
    p = sub.add_parser("history-storage")
    for arg in ("source_topic", "brokers", "namespace", "table", "store"):
        p.add_argument(arg)
    p.add_argument("--copy-to", nargs="*", default=[], metavar="KEY=VALUE")
    for name, names in (("history-compaction", ("namespace", "table", "store")), ("relay", ("source_topic", "brokers", "channel", "channel_host")),
                        ("watch-feed", ("source_topic", "brokers", "commands_dir"))):
        p = sub.add_parser(name)
        for arg in names:
            p.add_argument(arg)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tickstream-{args.job}")
    work = (args.work or work_root(spark)).rstrip("/") + f"/{args.job}"
    trigger = "available" if args.once else None
    kafka = None if args.folder else getattr(args, "brokers", None)

    if args.job == "history-compaction":
        _history(spark, args).compact()
        return
    if args.job in ("symbol-average", "overall-average"):
        by_symbol = args.job == "symbol-average"
        source = _source(args, args.source_topic, "quote_messages")
        if args.mode == "window":
            J.run_complete_average(spark, source, work, args.every, by_symbol=by_symbol,
                                   target_topic=args.target_topic, brokers=kafka, trigger=trigger)
        else:
            J.run_trigger_average(spark, source, work, args.every, by_symbol,
                                  target_topic=args.target_topic, brokers=kafka, trigger=trigger)
    elif args.job == "history-storage":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.namespace}`")
        J.run_history_storage(spark, _source(args, args.source_topic, "quote_messages"), _history(spark, args).create(),
                              f"{work}/quarantine", f"{work}/checkpoints/history", trigger, args.every,
                              copy_to=dict(option.split("=", 1) for option in args.copy_to))
    elif args.job == "watch-feed":
        run_watch_feed(spark, _source(args, args.source_topic, "quote_messages"), J.command_stream(spark, args.commands_dir), work,
                       trigger=trigger, every=args.every)
    else:
        connect = None if args.channel_host == "none" else partial(RedisPublisher, args.channel_host)
        J.run_relay(spark, _source(args, args.source_topic, "average_messages"), args.channel, work,
                    connect=connect, trigger=trigger, every=args.every)
    if trigger is None:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
