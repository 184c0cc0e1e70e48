"""Column names and types of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FIELD_RULE = _struct(
    field_name=TEXT,
    field_type=TEXT,
    prefix=TEXT,
    seq=BooleanType(),
    parent_ref=TEXT,
    value_range=TEXT,
    choices=TEXT,
    joiner=TEXT,
    max_length=INT,
)

# Fields in a raw export file follow the column order of the table with the same name.
SCHEMAS = {
    "customers": _struct(
        customerid=TEXT,
        uniqueid=TEXT,
        fullname=TEXT,
        age=INT,
        gender=TEXT,
        emailid=TEXT,
        phonenos=TEXT,
        sizeoffamily=INT,
    ),
    "policies": _struct(
        policyid=TEXT,
        customerid=TEXT,
        premium=BIGINT,
        avgclaimamount=BIGINT,
        tenure=INT,
        startdate=DATE,
    ),
    "claims": _struct(
        claimid=TEXT,
        policyid=TEXT,
        transactionref=TEXT,
        datetime=DATE,
        claimtype=TEXT,
        policyfir=TEXT,
    ),
    "complaints": _struct(
        compliantid=TEXT,
        policyid=TEXT,
        transactionref=TEXT,
        description=TEXT,
        status=TEXT,
        datetime=DATE,
    ),
    "payments": _struct(
        paymentid=TEXT, policyid=TEXT, transactionref=TEXT, status=TEXT, datetime=DATE
    ),
    "providers": _struct(provider_id=BIGINT, provider_name=TEXT, provider_type=TEXT),
    "claim_items": _struct(
        item_id=BIGINT,
        claimid=TEXT,
        provider_id=BIGINT,
        procedure_code=TEXT,
        service_date=DATE,
        units=INT,
        billed_amount=BIGINT,
        paid_amount=BIGINT,
    ),
    "csv_lines": _struct(line_id=BIGINT, file_name=TEXT, line=TEXT),
    "text_lines": _struct(line_id=BIGINT, file_name=TEXT, line=TEXT),
    "stream_lines": _struct(
        line_id=BIGINT, sent_at=TIMESTAMP, received_at=TIMESTAMP, line=TEXT
    ),
    "lookup_lines": _struct(line_id=BIGINT, list_name=TEXT, line=TEXT),
    "dataset_specs": _struct(
        dataset=TEXT, dataset_no=INT, records=BIGINT, field_rules=ArrayType(_FIELD_RULE)
    ),
    "documents": _struct(doc_id=BIGINT, text=TEXT),
}

BOOK_TABLES = ("customers", "policies", "claims", "complaints", "payments")

# Maps each policy event table to its event type.
EVENT_KINDS = {"claims": "claim", "complaints": "complaint", "payments": "payment"}


def id_column(table: str) -> str:
    """Return the name of the table's ID column, which is non-null but may contain duplicates."""
    return SCHEMAS[table].names[0]
