"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

VOCABULARY = [
    f"{a}{b}{c}"
    for a in "bdfgklmnprst"
    for b in "aeiouäé"
    for c in ("n", "ro", "sti", "l")
]

# Column names the operators use internally, for testing collisions with input columns.
CLASHING_NAMES = (
    "key found copy place place_range rank text_hash block part stream digest start end length "
    "size item seed group host is_target is_run kept starts before after _route _digest"
).split()


def generate_text(seed, num_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def generate_sentences(seed, count, words_per_sentence=9):
    return " ".join(
        f"{generate_text(f'{seed} {n}', words_per_sentence).capitalize()}."
        for n in range(count)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice(VOCABULARY)
    return " ".join(words)


def create_df(spark, rows, **column_types):
    columns = zip(*rows) if rows else [[] for _ in column_types]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def documents(spark, rows):
    return create_df(spark, list(rows), doc_id=pa.int64(), text=pa.string()).coalesce(2)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def preserves_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
