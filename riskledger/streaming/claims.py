"""Streaming jobs for claim triage and complaint matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from riskledger.operators.activity import (
    FOLLOW_UP_DAYS,
    dated_events,
    follow_up_bucket,
    match_complaints,
)
from riskledger.operators.claims import route_claims
from riskledger.operators.risk import policy_risks
from riskledger.operators.skew import skew_join
from riskledger.plans.risk import LOWEST_POLICY_RISK_SQL, SCORE_INPUT_TABLES
from riskledger.rules import REPORTING_RULES
from riskledger.sources.commits import PARTITION_COLUMN, CommitTable, upsert_by
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import read_tables, stream_table
from riskledger.streaming.lookup import BucketedLookup
from riskledger.streaming.runtime import StreamJob, create_commit_writer


class ClaimTriage(StreamJob):
    """Writes each claim exactly once to ``routed``, partitioned by route.

    Use ``routed.read([route])`` to read a single partition.

    Args:
        risks: One ``risk`` per ``policyid``. Written to a lookup table each time the job starts,
            so each micro-batch looks up only the policies it references.
    """

    def __init__(self, claims: DataFrame, risks: DataFrame, folder: str) -> None:
        super().__init__(claims.sparkSession, folder)
        self._claims = claims
        self._current_risks = risks
        self.risks = BucketedLookup(
            self.spark, f"{folder}/policy_risks", risks.schema, "policyid"
        )
        self.routed = CommitTable(
            self.spark,
            f"{folder}/routed",
            "claimid STRING, policyid STRING, claim_date DATE, risk INT, route STRING",
            arrange=lambda df: df.withColumn(PARTITION_COLUMN, col("route")),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def route_batch(batch_df: DataFrame) -> DataFrame:
            return route_claims(batch_df, self.risks.around(batch_df))

        self.risks.table.replace(self._current_risks)
        return {"routes": create_commit_writer(self._claims, self.routed, route_batch)}

    def result(self) -> DataFrame:
        return self.routed.read()


def stream_claim_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route claims by risk to early intervention, automatic adjudication or manual review."""
    risks = policy_risks(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), REPORTING_RULES
    )
    claims = stream_table(spark, data_dir, "claims")
    return ClaimTriage(claims, risks, create_scratch_folder(spark, "triage")).drain()


CLAIM_ROUTES_SQL = f"""
SELECT claimid, policyid, datetime AS claim_date, risk,
    CASE risk WHEN -1 THEN 'early_intervention' WHEN 1 THEN 'auto_adjudication'
        ELSE 'manual_review' END AS route
FROM claims LEFT JOIN ({LOWEST_POLICY_RISK_SQL}) USING (policyid)
"""


class ComplaintMatcher(StreamJob):
    """Maintains a table of complaints raised within ``within_days`` after a claim on their policy.

    Either side may arrive first and be arbitrarily late, so a stream-stream join could never evict
    state with a watermark. It would also join all events of a skewed policy in a single task.
    Instead, events are stored by policy and period, and each micro-batch reads and rematches only
    the affected ones.
    """

    def __init__(
        self,
        claims: DataFrame,
        complaints: DataFrame,
        folder: str,
        within_days: int = FOLLOW_UP_DAYS,
    ) -> None:
        super().__init__(claims.sparkSession, folder)
        period = follow_up_bucket(col("event_date"), within_days)
        events = dated_events(claims=claims, complaints=complaints).dropna()
        self._arrivals = events.withColumn("period", period)
        self._within_days = within_days
        self.events = BucketedLookup(
            self.spark, f"{folder}/events", self._arrivals.schema, "policyid", "period"
        )
        self.matches = CommitTable(
            self.spark,
            f"{folder}/complaints_after_claims",
            "compliantid STRING, policyid STRING, complaint_date DATE,"
            " claim_count BIGINT, last_claim_date DATE",
            upsert_by("compliantid", "policyid", "complaint_date"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = create_commit_writer(
            self._arrivals, self.events.table, then=self._match_again
        )
        return {"matches": writer}

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match_again(self, batch_df: DataFrame, label: str) -> None:
        # Matches can span two periods: a claim in one and a complaint in the next.
        claims = self._near(batch_df, "claim", periods_back=1)
        complaints = self._near(batch_df, "complaint", periods_back=0)
        self.matches.compact()
        self.matches.append(
            match_complaints(claims, complaints, self._within_days), label
        )

    def _near(self, batch_df: DataFrame, kind: str, periods_back: int) -> DataFrame:
        """Return stored ``kind`` events for the batch's policies in the same or adjacent periods."""
        is_kind = col("kind") == kind
        period = col("period")
        # The first micro-batch, which is the largest, has no earlier events to look up.
        if len(self.events.table.labels()) == 1:
            return batch_df.filter(is_kind)
        periods = explode(sequence(period - periods_back, period + 1)).alias("period")
        affected_keys = batch_df.select("policyid", periods).distinct()
        candidate_events = self.events.around(affected_keys).filter(is_kind)
        return skew_join(
            candidate_events, affected_keys, ["policyid", "period"], "left_semi"
        )


def stream_complaints_after_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed complaints to streamed claims on the same policy in the preceding 30 days."""
    claims, complaints = (
        stream_table(spark, data_dir, name) for name in ("claims", "complaints")
    )
    return ComplaintMatcher(
        claims, complaints, create_scratch_folder(spark, "follow-ups")
    ).drain()


COMPLAINTS_AFTER_CLAIMS_SQL = """
SELECT compliantid, policyid, complaints.datetime AS complaint_date,
    count(DISTINCT claimid) AS claim_count, max(claims.datetime) AS last_claim_date
FROM complaints JOIN claims USING (policyid)
WHERE complaints.datetime - claims.datetime BETWEEN 0 AND 30
GROUP BY ALL
"""
