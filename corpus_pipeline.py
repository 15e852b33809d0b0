"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the documents table columns and drop any others. Every stage accepts empty input.
See the operators' docstrings for how nulls and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from carelake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from carelake.llm.pii import redact_pii
from carelake.llm.quality import drop_rejected
from carelake.llm.queries import END_ID, TOKENIZER, read_documents
from carelake.llm.simhash import drop_near_duplicates
from carelake.llm.suffix_dedup import remove_repeated_bytes
from carelake.session import build_session, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail document- or host-level quality rules, including null/empty text."""
    return drop_rejected(docs.select(DOCUMENT_COLUMNS))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to one row with the smallest id. Null-id rows are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in earlier documents.

    All rows are kept; null text becomes empty.
    """
    return _recompute_char_counts(remove_repeated_bytes(docs.select(DOCUMENT_COLUMNS)))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept; null text becomes empty."""
    return _recompute_char_counts(redact_pii(docs.select(DOCUMENT_COLUMNS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and sequence position."""
    chunks_df = chunk_documents(docs, TOKENIZER, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_chunks(chunks_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("sequences", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
