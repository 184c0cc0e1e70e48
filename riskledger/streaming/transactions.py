"""Maintaining the transactions from the streams of claims, complaints and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from riskledger.operators.skew import skew_join
from riskledger.operators.transactions import (
    EVENT_COUNTS,
    LINK_KEY,
    count_events,
    count_links,
    transaction_figures,
)
from riskledger.plans.transactions import POLICY_TRANSACTIONS_SQL
from riskledger.rules import RiskRules
from riskledger.sources.commits import CommitTable, upsert_by
from riskledger.sources.schemas import EVENT_KINDS
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import Book, read_tables, stream_table
from riskledger.streaming.lookup import BucketedLookup
from riskledger.streaming.runtime import StreamJob, create_commit_writer

_INITIAL_COMMIT_LABEL = "without-events"


class TransactionTracker(StreamJob):
    """Maintains one transaction per policy-customer link, upserting those with new events.

    The table is initialized with every link and zero event counts. The query state holds four
    counters per policy, and each micro-batch looks up links only for the updated policies.

    Args:
        book: Static customers and policies, read on the first start, and streaming events.
    """

    def __init__(
        self,
        book: Book,
        folder: str,
        payment_threshold: int = RiskRules.payment_threshold,
    ) -> None:
        super().__init__(book.customers.sparkSession, folder)
        self._book = book
        self._all_links = count_links(book.customers, book.policies)
        self.links = BucketedLookup(
            self.spark, f"{folder}/links", self._all_links.schema, "policyid"
        )
        self._columns = [
            *LINK_KEY,
            "link_count",
            *transaction_figures(payment_threshold),
        ]
        self.transactions = CommitTable(
            self.spark,
            f"{folder}/transactions",
            "policyid STRING, customerid STRING, link_count BIGINT,"
            " claims_count BIGINT, complaints_count BIGINT, payment_status STRING",
            upsert_by(*LINK_KEY),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        self.links.table.replace(self._all_links, _INITIAL_COMMIT_LABEL)
        initial_df = self.links.table.read().withColumns(
            {name: lit(0) for name in EVENT_COUNTS}
        )
        self.transactions.replace(
            initial_df.select(*self._columns), _INITIAL_COMMIT_LABEL
        )

        counts = count_events(*self._book.events)
        changes_table = CommitTable(
            self.spark,
            f"{self.folder}/count_changes",
            counts.schema,
            upsert_by("policyid"),
        )
        return {
            "counts": create_commit_writer(
                counts, changes_table, then=self._upsert
            ).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self.transactions.read()

    def _upsert(self, batch_df: DataFrame, label: str) -> None:
        updates_df = skew_join(
            self.links.around(batch_df), batch_df, "policyid"
        ).select(*self._columns)
        self.transactions.compact()
        self.transactions.append(updates_df, label)


def stream_policy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct transactions with their number of links, maintained from three streams."""
    static_dfs = read_tables(spark, data_dir, "customers", "policies")
    streams = [stream_table(spark, data_dir, table) for table in EVENT_KINDS]
    return TransactionTracker(
        Book(*static_dfs, *streams), create_scratch_folder(spark, "tracker")
    ).drain()


DISTINCT_TRANSACTIONS_SQL = f"""
SELECT policyid, customerid, count(*) AS link_count, claims_count, complaints_count, payment_status
FROM ({POLICY_TRANSACTIONS_SQL}) GROUP BY ALL
"""
