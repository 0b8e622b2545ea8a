"""Command line: list the jobs, run one into a Parquet folder, or run the live stream.

    python -m wordtally list
    python -m wordtally run word_count /data/wordcount /data/out/word_count
    python -m wordtally stream --bootstrap-servers broker:9092 --topics test-wordcount \\
        --work-dir hdfs:///jobs/wordcount
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOBS
from .session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordtally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job over the tables under ROOT and write it to OUT")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("out", help="new folder for the result (Parquet)")
    run.add_argument("--master", default=None)
    stream = sub.add_parser("stream", help="run the word-count stream against a broker")
    stream.add_argument("--bootstrap-servers", required=True)
    stream.add_argument("--topics", default="test-wordcount", help="comma-separated topic names")
    stream.add_argument("--work-dir", required=True, help="shared folder for checkpoint, ledger and store")
    stream.add_argument("--interval", default="60 seconds")
    stream.add_argument("--wait-seconds", type=int, default=3600)
    stream.add_argument("--starting-offsets", default=None, help="JSON of start positions per partition")
    stream.add_argument("--epoch-base", type=int, default=0)
    stream.add_argument("--from-ledger", action="store_true",
                        help="go on behind the last committed batch of the work folder, with a new checkpoint")
    stream.add_argument("--master", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        JOBS[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
        return 0
    from .sources.topics import read_kafka_stream
    from .streaming.word_store import WordStoreJob

    topics = [t for t in args.topics.split(",") if t]
    offsets, epoch_base = args.starting_offsets, args.epoch_base
    if args.from_ledger:
        found, epoch_base = WordStoreJob(args.work_dir).resume_point(spark)
        offsets = found or None
    stream = read_kafka_stream(spark, args.bootstrap_servers, topics, offsets)
    query = WordStoreJob(args.work_dir, epoch_base=epoch_base).start(stream, interval=args.interval)
    query.awaitTermination(args.wait_seconds)
    query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
