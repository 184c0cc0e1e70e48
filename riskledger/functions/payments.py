"""Rules for flagging invalid payments and classifying policies as unfair."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Exports may quote or truncate the status, so any substring of this text (with quotes) is valid.
VALID_STATUS_TEXT = '"received"'
UNFAIR = "unfair"


def is_invalid_payment(status: Column) -> Column:
    """Check whether a status is invalid. Never returns null; null and empty statuses are valid."""
    return status.isNotNull() & ~lit(VALID_STATUS_TEXT).contains(status)


def is_unfair(
    total_count: Column, invalid_count: Column, threshold: Column | int
) -> Column:
    """Check that an invalid payment exists and the total-to-invalid ratio is >= ``threshold``.

    A policy whose payments are mostly invalid is therefore not unfair.
    """
    return (invalid_count > 0) & (total_count >= invalid_count * threshold)


def payment_status(
    total_count: Column, invalid_count: Column, threshold: int
) -> Column:
    """Return ``unfair`` if the counts satisfy ``is_unfair``, otherwise null."""
    return when(is_unfair(total_count, invalid_count, threshold), UNFAIR)
