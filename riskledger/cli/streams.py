"""CLI commands for the streaming jobs."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from riskledger.cli.options import (
    Subparsers,
    add_command,
    add_rule_options,
    rules_from_args,
)
from riskledger.operators.risk import policy_risks
from riskledger.sources.schemas import EVENT_KINDS
from riskledger.sources.tables import Book, read_tables, stream_table
from riskledger.streaming.claims import ClaimTriage, ComplaintMatcher
from riskledger.streaming.lines import read_folder_stream, read_socket_stream
from riskledger.streaming.payments import (
    PaymentIngest,
    PolicyRiskTracker,
    filter_payment_lines,
)
from riskledger.streaming.runtime import StreamJob
from riskledger.streaming.transactions import TransactionTracker
from riskledger.streaming.windows import (
    OUT_OF_ORDER_SECONDS,
    EventTimeWordCounts,
    TrendingWords,
)
from riskledger.streaming.words import BATCH_SECONDS, BatchWordCounts, RunningWordCounts

TABLE_STREAMS = (
    "running-words",
    "event-time-words",
    "trending-words",
    "claim-triage",
    "complaints-after-claims",
    "payment-ingest",
    "policy-risk",
    "transactions",
)


def _build_table_job(spark: SparkSession, args: Namespace) -> StreamJob:
    read_stream = partial(
        stream_table, spark, args.data_dir, files_per_batch=args.files_per_batch
    )
    read_static = partial(read_tables, spark, args.data_dir)
    rules = rules_from_args(args)
    output = args.output
    delay = args.disorder_seconds
    match args.job:
        case "running-words":
            return RunningWordCounts(read_stream("stream_lines"), output)
        case "event-time-words":
            return EventTimeWordCounts(
                read_stream("stream_lines"), output, disorder_seconds=delay
            )
        case "trending-words":
            return TrendingWords(
                read_stream("stream_lines"), output, disorder_seconds=delay
            )
        case "claim-triage":
            risks = policy_risks(
                *read_static("customers", "policies", "payments"), rules
            )
            return ClaimTriage(read_stream("claims"), risks, output)
        case "complaints-after-claims":
            return ComplaintMatcher(
                read_stream("claims"), read_stream("complaints"), output
            )
        case "payment-ingest":
            return PaymentIngest(filter_payment_lines(read_stream("csv_lines")), output)
        case "policy-risk":
            dimensions = read_static("customers", "policies")
            return PolicyRiskTracker(
                read_stream("payments"), *dimensions, output, rules
            )
        case "transactions":
            book = Book(
                *read_static("customers", "policies"), *map(read_stream, EVENT_KINDS)
            )
            return TransactionTracker(book, output, rules.payment_threshold)
    raise ValueError(f"there is no streaming job {args.job!r}")


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    if args.drain:
        job.drain()
    else:
        job.start(args.interval)
        job.spark.streams.awaitAnyTermination()


def stream_words(spark: SparkSession, args: Namespace) -> None:
    """Count words per micro-batch of a text stream, printing and writing each result."""
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        lines = read_socket_stream(spark, host, int(port))
    else:
        lines = read_folder_stream(spark, args.folder)
    _run_stream_job(BatchWordCounts(lines, args.output, args.interval), args)


def stream_payments(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw payment files from a landing directory, excluding duplicate and malformed rows."""
    _run_stream_job(
        PaymentIngest(read_folder_stream(spark, args.folder), args.output), args
    )


def stream_tables(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files as they are added to the tables in a data directory."""
    _run_stream_job(_build_table_job(spark, args), args)


def _add_run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "output", help="folder for tables and checkpoints; reuse it to resume"
    )
    command.add_argument(
        "--interval", type=int, default=BATCH_SECONDS, help="seconds per batch"
    )
    command.add_argument(
        "--drain", action="store_true", help="stop once all input is worked off"
    )


def add_commands(subparsers: Subparsers) -> None:
    command = add_command(subparsers, "stream-words", stream_words)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder into which text files are dropped")
    source.add_argument("--socket", metavar="HOST:PORT", help="peer that sends lines")
    _add_run_options(command)

    help_text = "folder into which payment files are dropped"
    _add_run_options(
        add_command(subparsers, "stream-payments", stream_payments, folder=help_text)
    )

    command = add_command(subparsers, "stream", stream_tables)
    command.add_argument("job", choices=TABLE_STREAMS)
    command.add_argument("data_dir", help="folder of the stored tables")
    command.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    command.add_argument(
        "--disorder-seconds",
        type=int,
        default=OUT_OF_ORDER_SECONDS,
        help="how long a window waits for lines out of order; later ones correct it",
    )
    _add_run_options(command)
    add_rule_options(command)
