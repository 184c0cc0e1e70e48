"""Serialize and parse transactions in the delimited text format used by legacy jobs.

The record format is ``policyid;customerid;claims_count;complaints_count;payment_status``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    size,
    split,
    when,
)

from riskledger.functions.fields import parse_value
from riskledger.operators.parsing import with_columns_computed_once
from riskledger.operators.transactions import LINK_KEY, TRANSACTION_FIGURES
from riskledger.sources.schemas import BIGINT

# The field delimiter within a record, and the placeholder for null values.
RECORD_SEPARATOR = ";"
NULL_MARKER = "None"

RECORD_FIELDS = (*LINK_KEY, *TRANSACTION_FIGURES)


def pack_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize transactions to ``record``, with a ``reject_reason`` if an id has the delimiter."""
    fields = [
        coalesce(col(name).cast("string"), lit(NULL_MARKER)) for name in RECORD_FIELDS
    ]
    id_has_separator = concat(*LINK_KEY).contains(RECORD_SEPARATOR)
    return transactions.select(
        concat_ws(RECORD_SEPARATOR, *fields).alias("record"),
        when(id_has_separator, "separator_in_id").alias("reject_reason"),
    )


def unpack_transactions(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into typed columns, with a ``reject_reason`` if it is malformed."""
    fields = col("fields")
    policy_id, customer_id, claims_count, complaints_count, status = (
        get(fields, index) for index in range(len(RECORD_FIELDS))
    )

    def is_invalid_number(value: Column) -> Column:
        return parse_value(value, BIGINT).isNull()

    reject_reason = when(size(fields) != len(RECORD_FIELDS), "field_count").when(
        is_invalid_number(claims_count)
        | ((complaints_count != NULL_MARKER) & is_invalid_number(complaints_count)),
        "bad_number",
    )
    return with_columns_computed_once(
        records, fields=split("record", RECORD_SEPARATOR)
    ).select(
        "record",
        policy_id.alias("policyid"),
        customer_id.alias("customerid"),
        claims_count.try_cast(BIGINT).alias("claims_count"),
        when(complaints_count != NULL_MARKER, complaints_count.try_cast(BIGINT)).alias(
            "complaints_count"
        ),
        when(status != NULL_MARKER, status).alias("payment_status"),
        reject_reason.alias("reject_reason"),
    )
