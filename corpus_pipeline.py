"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the document columns.

The first stage drops null and empty texts and the second drops duplicate rows; later stages do not
filter either. Null ids and very long texts get no special handling, extra columns pass through
regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskledger.llm.corpus import read_corpus_table
from riskledger.llm.decontamination import drop_contaminated
from riskledger.llm.importance import drop_low_quality
from riskledger.llm.jaccard_join import drop_near_duplicates
from riskledger.llm.packing import pack_documents
from riskledger.llm.secret_scan import redact_secrets
from riskledger.session import build_session
from riskledger.sources import filesystem
from riskledger.sources.scratch import materialize

END_OF_DOCUMENT_ID = 1


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into 2,048-token sequences."""
    return pack_documents(docs, END_OF_DOCUMENT_ID)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed token sequences."
    )
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    filesystem.require_absent(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
