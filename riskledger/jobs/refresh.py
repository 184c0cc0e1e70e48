"""Stored transactions that are kept up to date from new events alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from riskledger.operators.skew import replicate_rows, skew_join
from riskledger.operators.transactions import (
    EVENT_COUNTS,
    LINK_KEY,
    count_events,
    summarize_links,
    transaction_figures,
)
from riskledger.rules import RiskRules
from riskledger.sources.commits import CommitTable, upsert_by
from riskledger.sources.tables import Book

_INITIAL_STATE_LABEL = "first-state"
_INCREMENT_PREFIX = "increment-"
_SCHEMA = """
    policyid STRING, customerid STRING, link_count BIGINT,
    claims BIGINT, complaints BIGINT, total_payments BIGINT, invalid_payments BIGINT,
    changed_by STRING
"""


class TransactionStore:
    """Incrementally maintained transactions for a fixed set of customers and policies.

    Transaction metrics are not additive: zero claims are reported as one, and new payments can set
    or clear the unfair flag. The store therefore persists raw event counts, which are additive, and
    derives the metrics on read. An increment writes only the customer-policy links with new events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        payment_threshold: int = RiskRules.payment_threshold,
    ) -> None:
        self._table = CommitTable(spark, path, _SCHEMA, upsert_by(*LINK_KEY))
        self._figures = transaction_figures(payment_threshold)

    def create(self, book: Book) -> None:
        """Write the initial state unless it is already committed."""
        self._table.replace(
            summarize_links(book).withColumn("changed_by", lit("")),
            _INITIAL_STATE_LABEL,
        )

    def apply(
        self,
        increment: str,
        claims: DataFrame,
        complaints: DataFrame,
        payments: DataFrame,
    ) -> bool:
        """Add new events to the counts. Return False if the named increment was already applied."""
        if not self._table.has_commit(_INITIAL_STATE_LABEL):
            raise FileNotFoundError(
                f"{self._table.path} holds no first state to refresh"
            )
        new_counts = count_events(claims, complaints, payments).select(
            "policyid", struct(*EVENT_COUNTS).alias("new")
        )
        label = f"{_INCREMENT_PREFIX}{increment}"
        metrics = struct(*self._figures)
        updated_df = (
            skew_join(self._table.read(), new_counts, "policyid")
            .withColumn("before", metrics)
            .withColumns(
                {name: col(name) + col(f"new.{name}") for name in EVENT_COUNTS}
            )
            .withColumn(
                "changed_by", when(metrics != col("before"), label).otherwise("")
            )
        )
        applied = self._table.append(updated_df, label)
        self._table.compact()
        return applied

    def read(self) -> DataFrame:
        """Return one transaction per link, with a ``changed`` flag for the last increment."""
        increments = [
            label
            for label in self._table.labels()
            if label.startswith(_INCREMENT_PREFIX)
        ]
        changed = col("changed_by").isin(increments[-1:]).alias("changed")
        distinct_df = self._table.read().select(
            *LINK_KEY, *self._figures, changed, "link_count"
        )
        return replicate_rows(distinct_df, "link_count")
