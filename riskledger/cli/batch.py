"""CLI commands for the batch jobs."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskledger.cli.options import (
    Subparsers,
    add_command,
    add_rule_options,
    rules_from_args,
)
from riskledger.jobs.billing import run_adjudication, run_overpayment_review
from riskledger.jobs.claim_risk import run_claim_risk
from riskledger.jobs.customer_policies import TABLE_NAME, run_customer_policies
from riskledger.jobs.exchange import export_transactions, import_transactions
from riskledger.jobs.generate import run_generate
from riskledger.jobs.loading import run_load
from riskledger.jobs.merging import run_payment_merge, run_policy_upsert
from riskledger.jobs.refresh import TransactionStore
from riskledger.jobs.transactions import run_transactions
from riskledger.jobs.word_statistics import run_word_statistics
from riskledger.operators.billing import BillingRules
from riskledger.operators.synthesis import LookupList, create_literal_list
from riskledger.operators.transactions import build_transactions
from riskledger.sources.descriptions import BASE_CUSTOMERS, read_description
from riskledger.sources.exports import file_name, read_numbered_lines
from riskledger.sources.records import PARQUET, RECORD_FORMATS
from riskledger.sources.schemas import BOOK_TABLES
from riskledger.sources.standard_book import SAMPLE_DOMAINS, SAMPLE_NAMES, STANDARD_BOOK
from riskledger.sources.tables import read_book, read_events, read_table, table_path

EXPORT_DIR_HELP = "folder of the raw <table>.csv files"
DATA_DIR_HELP = "folder of the stored tables"
EXCHANGE_DIR_HELP = "folder whose subfolder transactions holds the sequence files"


def transactions(spark: SparkSession, args: Namespace) -> None:
    """Build and write transaction records from the five raw files."""
    run_transactions(spark, args.export_dir, args.payment_threshold, args.record_format)


def claim_risk(spark: SparkSession, args: Namespace) -> None:
    """Score the raw policies against the stored records, and export the customer policies."""
    run_claim_risk(
        spark, args.export_dir, rules_from_args(args), args.record_format, args.output
    )


def customer_policies(spark: SparkSession, args: Namespace) -> None:
    """Run both stages on the stored tables as a resumable job and publish the result table."""
    run_customer_policies(
        spark, args.data_dir, args.work_dir, rules_from_args(args), args.table
    )


def export_records(spark: SparkSession, args: Namespace) -> None:
    """Write the transactions of the stored tables as sequence files, for older jobs."""
    book = read_book(spark, args.data_dir)
    export_transactions(
        build_transactions(book, args.payment_threshold), args.exchange_dir
    )


def import_records(spark: SparkSession, args: Namespace) -> None:
    """Read sequence files of packed transactions into typed columns."""
    import_transactions(spark, args.exchange_dir).write.parquet(args.output)


def number_lines(spark: SparkSession, args: Namespace) -> None:
    """Load text files into a table of numbered lines for the delivery and word reports."""
    read_numbered_lines(spark, args.files).write.parquet(
        table_path(args.data_dir, args.table)
    )


def word_statistics(spark: SparkSession, args: Namespace) -> None:
    """Write word counts for text files and print the number of distinct words."""
    print(f"Distinct words: {run_word_statistics(spark, args.corpus, args.output)}")


def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate related synthetic raw files of any size from a field specification."""

    def load_lookup(path: str | None, samples: Sequence[str]) -> LookupList:
        if path is None:
            return create_literal_list(spark, samples)
        return LookupList(read_numbered_lines(spark, [path]))

    datasets = (
        read_description(spark, args.description) if args.description else STANDARD_BOOK
    )
    lookups = load_lookup(args.names, SAMPLE_NAMES), load_lookup(
        args.domains, SAMPLE_DOMAINS
    )
    options = {"seed": args.seed, "as_of_year": args.as_of_year}
    run_generate(spark, datasets, *lookups, args.export_dir, args.customers, **options)


def _read_export_lines(spark: SparkSession, args: Namespace, *tables: str) -> DataFrame:
    return read_numbered_lines(
        spark, [f"{args.export_dir}/{file_name(table)}" for table in tables]
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Append raw files to the typed tables, quarantining malformed lines."""
    lines = _read_export_lines(spark, args, *args.tables)
    run_load(lines, args.tables, args.data_dir, args.delivery, args.strict)


def upsert_policies(spark: SparkSession, args: Namespace) -> None:
    """Upsert a raw policies file into the policies table, keeping the latest record per policy."""
    existing = read_table(spark, args.data_dir, "policies")
    run_policy_upsert(
        existing,
        _read_export_lines(spark, args, "policies"),
        args.data_dir,
        args.delivery,
    )


def merge_payments(spark: SparkSession, args: Namespace) -> None:
    """Insert payments from a raw file, skipping ids that already exist."""
    existing = read_table(spark, args.data_dir, "payments")
    run_payment_merge(
        existing,
        _read_export_lines(spark, args, "payments"),
        args.data_dir,
        args.delivery,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Store the transactions of a book, or count an increment of events into them."""
    store = TransactionStore(spark, args.store, args.payment_threshold)
    if args.increment is None:
        store.create(read_book(spark, args.data_dir))
    else:
        store.apply(args.increment, **read_events(spark, args.data_dir))
    if args.output:
        store.read().write.parquet(args.output)


def review_overpayments(spark: SparkSession, args: Namespace) -> None:
    """Find claims billed above the usual amount for their procedure and provider."""
    rules = BillingRules(args.overbilling_factor, args.min_peers)
    run_overpayment_review(spark, args.data_dir, args.output, rules)


def adjudicate(spark: SparkSession, args: Namespace) -> None:
    """Compute each claim's payable amount and report why items were denied or reduced."""
    rules = BillingRules(args.overbilling_factor, args.min_peers)
    run_adjudication(spark, args.data_dir, args.output, rules, args.growth_rate)


def add_commands(subparsers: Subparsers) -> None:
    command = add_command(
        subparsers, "transactions", transactions, export_dir=EXPORT_DIR_HELP
    )
    command.add_argument("--record-format", choices=RECORD_FORMATS, default=PARQUET)
    add_rule_options(command, "payment_threshold")

    command = add_command(
        subparsers, "claim-risk", claim_risk, export_dir=EXPORT_DIR_HELP
    )
    command.add_argument("--record-format", choices=RECORD_FORMATS, default=PARQUET)
    command.add_argument(
        "--output", help="new folder; default: <export_dir>/customer_policies"
    )
    add_rule_options(command, "as_of_year", "growth_rate", "fair_rate", "unfair_rate")

    paths = {"data_dir": DATA_DIR_HELP, "work_dir": "folder that keeps the stages"}
    command = add_command(subparsers, "customer-policies", customer_policies, **paths)
    command.add_argument("--table", default=TABLE_NAME, help="default: %(default)s")
    add_rule_options(command)

    paths = {"data_dir": DATA_DIR_HELP, "exchange_dir": EXCHANGE_DIR_HELP}
    command = add_command(subparsers, "export-transactions", export_records, **paths)
    add_rule_options(command, "payment_threshold")

    paths = {
        "exchange_dir": EXCHANGE_DIR_HELP,
        "output": "new Parquet folder for the transactions",
    }
    add_command(subparsers, "import-transactions", import_records, **paths)

    command = add_command(
        subparsers, "number-lines", number_lines, data_dir=DATA_DIR_HELP
    )
    command.add_argument("table", choices=("csv_lines", "text_lines"))
    command.add_argument(
        "files", nargs="+", help="text files, or folders of their parts"
    )

    paths = {"corpus": "text file or folder", "output": "new folder for the counts"}
    add_command(subparsers, "word-statistics", word_statistics, **paths)

    command = add_command(subparsers, "generate", generate, export_dir=EXPORT_DIR_HELP)
    command.add_argument("--description", help="JSON file; default: the standard book")
    command.add_argument("--names", help="text file with one name per line")
    command.add_argument("--domains", help="text file with one mail domain per line")
    command.add_argument("--customers", type=int, default=BASE_CUSTOMERS)
    command.add_argument("--seed", type=int, default=0)
    add_rule_options(command, "as_of_year")

    loaders = {
        "load": load,
        "upsert-policies": upsert_policies,
        "merge-payments": merge_payments,
    }
    for name, run in loaders.items():
        command = add_command(
            subparsers, name, run, export_dir=EXPORT_DIR_HELP, data_dir=DATA_DIR_HELP
        )
        command.add_argument(
            "--delivery", required=True, help="a name that is taken in only once"
        )
        if run is load:
            command.add_argument(
                "--tables", nargs="+", choices=BOOK_TABLES, default=BOOK_TABLES
            )
            command.add_argument(
                "--strict", action="store_true", help="fail on any bad line"
            )

    paths = {
        "data_dir": "the book, or the increment's events",
        "store": "folder of the state",
    }
    command = add_command(subparsers, "refresh", refresh, **paths)
    command.add_argument("--increment", help="a name that is counted only once")
    command.add_argument("--output", help="new Parquet folder for the transactions")
    add_rule_options(command, "payment_threshold")

    for name, run in {
        "review-overpayments": review_overpayments,
        "adjudicate": adjudicate,
    }.items():
        command = add_command(
            subparsers, name, run, data_dir=DATA_DIR_HELP, output="new folder"
        )
        command.add_argument(
            "--overbilling-factor", type=float, default=BillingRules.overbilling_factor
        )
        command.add_argument("--min-peers", type=int, default=BillingRules.min_peers)
        if run is adjudicate:
            add_rule_options(command, "growth_rate")
