"""Streaming jobs that ingest premium payments and update policy risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from riskledger.functions.fields import FIELD_SEPARATOR, is_data_line
from riskledger.functions.payments import UNFAIR, is_invalid_payment, payment_status
from riskledger.operators.parsing import accepted, parse_table
from riskledger.operators.risk import choose_risk, compute_policy_outlooks
from riskledger.operators.skew import union_by_name
from riskledger.plans.deliveries import parsed_table_sql
from riskledger.plans.risk import LOWEST_POLICY_RISK_SQL
from riskledger.plans.transactions import PAYMENT_FAIRNESS_SQL
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.commits import CommitTable, upsert_by
from riskledger.sources.exports import file_name
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.schemas import SCHEMAS
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import read_tables, stream_table
from riskledger.streaming.runtime import (
    StreamJob,
    create_commit_writer,
    deduplicate_stream,
)

# A stream has no first line to read the header from, so derive it from the schema.
PAYMENTS_HEADER = FIELD_SEPARATOR.join(SCHEMAS["payments"].names)


def filter_payment_lines(lines: DataFrame) -> DataFrame:
    """Filter an export's lines to those from the payments file."""
    return lines.filter(col("file_name") == file_name("payments"))


class PaymentIngest(StreamJob):
    """Parses each raw ``line``, appends payments to a typed table and quarantines invalid lines.

    Exact duplicates are dropped however late they arrive, so the state store retains every
    distinct payment. Versions of a payment that differ in any field are all kept.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(lines.sparkSession, folder)
        data_lines = lines.filter(is_data_line(col("line"), PAYMENTS_HEADER))
        self._parsed = parse_table(data_lines, "payments")
        self.payments = CommitTable(
            self.spark, f"{folder}/payments", SCHEMAS["payments"]
        )
        self.quarantine = Quarantine(self.spark, folder, "payments")

    def writers(self) -> dict[str, DataStreamWriter]:
        deduplicated_df = deduplicate_stream(
            accepted(self._parsed).select(*SCHEMAS["payments"].names)
        )
        return {
            "payments": create_commit_writer(deduplicated_df, self.payments).outputMode(
                "update"
            ),
            "quarantine": create_commit_writer(
                self.quarantine.rejects_of(self._parsed), self.quarantine
            ),
        }

    def result(self) -> DataFrame:
        return self.payments.read()


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export's lines as a stream and return the parsed, deduplicated payments."""
    lines = filter_payment_lines(stream_table(spark, data_dir, "csv_lines"))
    return PaymentIngest(lines, create_scratch_folder(spark, "payment-ingest")).drain()


_PAYMENT_LINES_SQL = f"""
SELECT *, string_split(line, ',') AS fields FROM csv_lines
WHERE NOT contains('{PAYMENTS_HEADER}', line)
"""

INGESTED_PAYMENTS_SQL = f"""
SELECT DISTINCT * EXCLUDE (line_id, reject_reason)
FROM ({parsed_table_sql("payments", _PAYMENT_LINES_SQL)}) WHERE reject_reason IS NULL
"""


class PolicyRiskTracker(StreamJob):
    """Upserts the payment counts, payment status and risk of each policy that receives a payment.

    A second stream seeds the query state once with each policy's two possible risk scores. After
    that, micro-batches need no join and update only the policies with new payments.

    Args:
        customers: Read once, like ``policies``, when the job starts for the first time.
    """

    def __init__(
        self,
        payments: DataFrame,
        customers: DataFrame,
        policies: DataFrame,
        folder: str,
        rules: RiskRules,
    ) -> None:
        super().__init__(payments.sparkSession, folder)
        self._payments = payments
        self._outlooks = compute_policy_outlooks(customers, policies, rules)
        self._threshold = rules.payment_threshold
        self.risks = CommitTable(
            self.spark,
            f"{folder}/policy_risk",
            "policyid STRING, total_payments BIGINT, invalid_payments BIGINT,"
            " payment_status STRING, risk INT",
            upsert_by("policyid"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        payments = self._payments.withColumn(
            "invalid", is_invalid_payment(col("status"))
        )
        total = col("total_payments")
        invalid = col("invalid_payments")
        risk_updates = (
            union_by_name(
                [
                    payments.select("policyid", "invalid").dropna(),
                    self._outlook_stream(),
                ]
            )
            .groupBy("policyid")
            .agg(
                count("invalid").alias("total_payments"),
                count_if("invalid").alias("invalid_payments"),
                F.min("fair_risk").alias("fair_risk"),
                F.min("unfair_risk").alias("unfair_risk"),
            )
            .filter(total > 0)
            .withColumn(
                "payment_status", payment_status(total, invalid, self._threshold)
            )
            .select("*", choose_risk(col("payment_status") == UNFAIR))
        )
        return {
            "risks": create_commit_writer(risk_updates, self.risks).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self.risks.read()

    def _outlook_stream(self) -> DataFrame:
        table = CommitTable(
            self.spark, f"{self.folder}/outlooks", self._outlooks.schema
        )
        table.replace(self._outlooks, "at-start")
        return self.spark.readStream.schema(table.schema).parquet(
            table.folder_of("at-start")
        )


def stream_policy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the payment status and risk of each policy in the payments stream."""
    payments = stream_table(spark, data_dir, "payments")
    customers, policies = read_tables(spark, data_dir, "customers", "policies")
    folder = create_scratch_folder(spark, "policy-risk")
    return PolicyRiskTracker(
        payments, customers, policies, folder, REPORTING_RULES
    ).drain()


PAID_POLICY_RISK_SQL = f"""
SELECT * FROM ({PAYMENT_FAIRNESS_SQL}) LEFT JOIN ({LOWEST_POLICY_RISK_SQL}) USING (policyid)
"""
