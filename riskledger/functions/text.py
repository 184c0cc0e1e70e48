"""Tokenization and normalization of free text, codes and contact details."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    translate,
    trim,
    when,
)


def split_words(line: Column) -> Column:
    """Split a line on single spaces without normalizing the tokens.

    Leading, trailing and consecutive spaces produce empty tokens; an empty line produces one.
    """
    return split(line, " ")


def normalize_ascii(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving other letters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is much faster and gives the same result for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    return trim(when(is_ascii, lower(text)).otherwise(translated))


def terms(text: Column) -> Column:
    """Extract distinct lowercase Unicode alphanumeric tokens; null input gives an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def complaint_subject(description: Column) -> Column:
    """Return the normalized text before the first ``"."`` or ``" - "``; empty for null input."""
    sentence = substring_index(coalesce(description, lit("")), ".", 1)
    return normalize_ascii(substring_index(sentence, " - ", 1))


def is_rejected(status: Column) -> Column:
    """Return true for a rejected complaint, false for a resolved one, and null otherwise."""
    code = normalize_ascii(status)
    return when(code == "rejected", True).when(code == "resolved", False)


def phone_digits(phone: Column) -> Column:
    """Extract the digits of a phone number; null for placeholders with all zeros or no digits."""
    return when(phone.rlike("[1-9]"), regexp_replace(phone, "[^0-9]", ""))
