"""Command line: list jobs, run a batch job to a table, or start a streaming job.

    python -m roadgrid list
    python -m roadgrid run JOB DATA_DIR [--out PATH] [--show N]
    python -m roadgrid explain JOB DATA_DIR
    python -m roadgrid publish {ingest_emission_trace,ingest_position_trace} DATA_DIR --servers HOST:PORT
    python -m roadgrid land RECORDS_PATH TABLE --buckets N
    python -m roadgrid stream KIND --checkpoint DIR (--landed PATH | --servers HOST:PORT --topic NAME)
                              [--out-topic NAME] [--result PATH] [--strict]
    python -m roadgrid check-records {ems,fcd} --landed PATH --usable PATH --malformed PATH --checkpoint DIR
    python -m roadgrid replay {ems,fcd} LINES RUNS --servers HOST:PORT --unusable PATH --checkpoint DIR

Under ``spark-submit`` the session comes from the submit options; run
directly, ``--master`` picks a local or cluster master.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadgrid.plans.catalog import JOBS
from roadgrid.sources.landing import land_bucketed
from roadgrid.sources.messages import landed_message_stream, landed_partition_streams, topic_stream
from roadgrid.streaming import boards
from roadgrid.streaming import jobs as streaming_jobs
from roadgrid.streaming.sinks import publish_replay
from roadgrid.streaming.sorting import USES, start_record_check, start_trace_replay, trace_line_stream

STREAMS = {
    "running-means": streaming_jobs.start_running_means,
    "running-counts": streaming_jobs.start_running_counts,
    "final-means": streaming_jobs.start_final_means,
    "final-counts": streaming_jobs.start_final_counts,
    "watermarked-means": streaming_jobs.start_watermarked_means,
    "watermarked-counts": streaming_jobs.start_watermarked_counts,
    "current-means": boards.start_current_means,
    "current-counts": boards.start_current_counts,
    "last-positions": boards.start_last_positions,
    "window-summaries-ems": lambda records, checkpoint, **kw: streaming_jobs.start_window_summaries(
        records, checkpoint, feed="ems", **kw),
    "window-summaries-fcd": lambda records, checkpoint, **kw: streaming_jobs.start_window_summaries(
        records, checkpoint, feed="fcd", **kw),
}
FINISHING_BATCH = -1
TOPIC_SINKS = {"running-means", "running-counts", "final-means", "final-counts"}


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("roadgrid").config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadgrid", description="Road-traffic telemetry jobs on Spark")
    p.add_argument("--master", help="Spark master, such as local[8]; default: from spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (the path must not exist yet)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("data_dir")
    publish = sub.add_parser("publish", help="replay archived traces into their runs' topics")
    publish.add_argument("job", choices=["ingest_emission_trace", "ingest_position_trace"])
    publish.add_argument("data_dir")
    publish.add_argument("--servers", required=True, help="broker bootstrap servers")
    land = sub.add_parser("land", help="append landed records to a table bucketed by record key")
    land.add_argument("records", help="Parquet folder or file of landed records")
    land.add_argument("table", help="catalog table name")
    land.add_argument("--buckets", type=int, required=True)
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--landed", help="folder of landed records to stream, oldest file first")
    stream.add_argument("--servers", help="broker bootstrap servers")
    stream.add_argument("--topic", help="input topic")
    stream.add_argument("--partitions", type=int,
                        help="partitions of the input topic: the final jobs then wait for the slowest one")
    stream.add_argument("--out-topic", help="output topic for the result lines")
    stream.add_argument("--result", help="folder to write results to")
    stream.add_argument("--strict", action="store_true", help="stop at the first malformed record")
    stream.add_argument("--max-files", type=int, help="files per micro-batch when streaming a folder")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    stream.add_argument("--finish", action="store_true",
                        help="with --once, --landed and --result: the input is complete, so emit the windows still open")
    stream.add_argument("--clock", choices=["arrival", "processing"], default="arrival",
                        help="window clock of the final jobs")
    check = sub.add_parser("check-records", help="part usable from malformed records, for a job to stream the usable ones")
    check.add_argument("feed", choices=["ems", "fcd"])
    check.add_argument("--use", choices=USES, default="complete",
                       help="complete records (final jobs), or those with a time and a position (other jobs)")
    check.add_argument("--landed", help="folder of landed records")
    check.add_argument("--servers", help="broker bootstrap servers")
    check.add_argument("--topic", help="input topic")
    check.add_argument("--usable", required=True, help="folder for the usable records")
    check.add_argument("--malformed", required=True, help="folder for the others, each with a reason")
    replay = sub.add_parser("replay", help="publish archived trace lines as new files come, and set unusable lines aside")
    replay.add_argument("feed", choices=["ems", "fcd"])
    replay.add_argument("lines", help="folder of trace lines (Parquet)")
    replay.add_argument("runs", help="table of replay runs (Parquet)")
    replay.add_argument("--servers", help="broker bootstrap servers")
    replay.add_argument("--result", help="folder to write the published records to")
    replay.add_argument("--unusable", required=True, help="folder for lines without a usable time")
    for stream in (check, replay):
        stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    return p


def _sort(spark: SparkSession, args) -> None:
    """Run ``check-records`` or ``replay``."""
    trigger = {"availableNow": True} if args.once else None
    if args.command == "replay":
        query = start_trace_replay(trace_line_stream(spark, args.lines), spark.read.parquet(args.runs), args.feed, args.unusable,
                                   args.checkpoint, args.servers, args.result, trigger)
    else:
        records = landed_message_stream(spark, args.landed) if args.landed else topic_stream(spark, args.servers, args.topic)
        query = start_record_check(records, args.feed, args.usable, args.malformed, args.checkpoint, args.use, trigger=trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    spark = _session(args.master)
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
        if not args.out and not args.show:
            result.write.format("noop").mode("overwrite").save()
        return 0
    if args.command == "publish":
        publish_replay(JOBS[args.job](spark, args.data_dir), args.servers)
        return 0
    if args.command == "land":
        land_bucketed(spark.read.parquet(args.records), args.table, args.buckets)
        return 0
    if args.command in ("check-records", "replay"):
        _sort(spark, args)
        return 0
    if args.command == "explain":
        JOBS[args.job](spark, args.data_dir).explain("formatted")
        return 0
    if bool(args.landed) == bool(args.topic):
        raise SystemExit("give exactly one input: --landed PATH or --servers with --topic")
    if args.finish and not (args.once and args.landed and args.result and args.kind in ("final-means", "final-counts")
                            and args.clock == "arrival"):
        raise SystemExit("--finish goes with --once, --landed and --result, and the final jobs on the arrival clock")
    by_partition = args.kind.startswith("final") and args.clock == "arrival"
    if args.landed and by_partition:
        records = landed_partition_streams(spark, args.landed, args.max_files)
    elif args.landed:
        records = landed_message_stream(spark, args.landed, args.max_files)
    elif by_partition and args.partitions:
        records = [topic_stream(spark, args.servers, args.topic, partition=p) for p in range(args.partitions)]
    else:
        records = topic_stream(spark, args.servers, args.topic)
    options = {"result_path": args.result, "trigger": {"availableNow": True} if args.once else None}
    if args.kind in TOPIC_SINKS:
        options.update(servers=args.servers, out_topic=args.out_topic)
    if args.kind.startswith(("running", "final")):
        options["landed_copies"] = bool(args.landed)
    if args.kind.startswith("final"):
        options["on_error"] = "fail" if args.strict else "drop"
        options["clock"] = args.clock
    late_rows = streaming_jobs.LateRows(spark, args.checkpoint)
    spark.streams.addListener(late_rows)
    try:
        query = STREAMS[args.kind](records, args.checkpoint, **options)
        query.awaitTermination()
        late = streaming_jobs.rows_behind_watermark(query, late_rows) if args.kind.startswith("final") else 0
    finally:
        spark.streams.removeListener(late_rows)
    if late:
        raise SystemExit(f"{late} rows came behind the watermark and are missing: land the files in order of arrival")
    if args.finish:
        _flush(spark, args, query)
    return 0


def _flush(spark: SparkSession, args, query) -> None:
    """Emit the windows the stream left open, now that its input is complete.

    They go to a batch folder of their own, outside the stream's numbers.
    """
    from roadgrid.plans.emissions import final_means
    from roadgrid.plans.traffic import final_counts
    from roadgrid.streaming.sinks import TableSink

    build = final_means if args.kind == "final-means" else final_counts
    batch = build(spark.read.parquet(args.landed), on_error="fail" if args.strict else "drop")
    rest = streaming_jobs.open_windows(batch, streaming_jobs.stream_watermark_ms(query))
    TableSink(args.result).write(rest, FINISHING_BATCH)


if __name__ == "__main__":
    sys.exit(main())
