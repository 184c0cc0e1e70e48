"""Operators that turn raw pages and documents into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Both are nullable,
and IDs need not be unique: a document is identified by the combination of its ID and text. Texts
are never truncated. Operators that return the input rows pass extra columns through regardless of
their names, except that a column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""
