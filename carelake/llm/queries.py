"""Queries that run each operator with production settings on the tables in a data directory.

Results are compact enough to store and compare across runs: they contain counts, offsets and
digests instead of full texts and token ids. Vocabulary files are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from carelake.llm.bpe import decode_ids, encode_texts
from carelake.llm.embedding_dedup import find_near_duplicate_vectors
from carelake.llm.packing import MAX_SEQUENCE_LENGTH, chunk_documents, pack_chunks
from carelake.llm.pii import detect_pii
from carelake.llm.pii_candidates import STRICT_GENERATORS
from carelake.llm.pretokens import ID_TYPE
from carelake.llm.quality import evaluate_documents
from carelake.llm.rows import SPACE
from carelake.llm.secret_ledger import BASE_RULES, find_secrets
from carelake.llm.simhash import find_near_duplicate_groups
from carelake.llm.spans import format_spans
from carelake.llm.substring_dedup import remove_repeated_words
from carelake.llm.suffix_dedup import remove_repeated_bytes
from carelake.llm.token_counts import count_tokens
from carelake.session import new_scratch_path
from carelake.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

# End-of-document token id used in training sequences.
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _span_summary(spans: Column, base_spans: Column, kinds: list[str]) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all ``spans`` as a string.

    Base spans are those unaffected by models or additional rules.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the maximum sequence length."""
    return count_tokens(_read_texts(spark, data_dir), TOKENIZER).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > MAX_SEQUENCE_LENGTH).alias("over_limit"),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, and all spans to redact."""
    spans = col("personal_data")
    strict_spans = F.filter(spans, lambda span: span["is_strict"])
    summary = _span_summary(
        spans, strict_spans, [generator.kind for generator in STRICT_GENERATORS]
    )
    return detect_pii(_read_texts(spark, data_dir)).select("doc_id", *summary)


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the filters."""
    return evaluate_documents(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group, and whether it represents the group."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), as_text=False).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret findings from a full scan into a new ledger."""
    spans = col("secrets")
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter(spans, lambda span: span["kind"].isin(kinds))
    findings_df = find_secrets(
        _read_texts(spark, data_dir), new_scratch_path(spark, "ledger")
    )
    return findings_df.select("doc_id", *_span_summary(spans, base_spans, kinds))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = chunk_documents(_read_texts(spark, data_dir), TOKENIZER, END_ID)
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in earlier documents."""
    normalized_text = trim(regexp_replace("text", rf"[{SPACE}]{{2,}}|[\x09-\x0D]", " "))
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it again, returning a digest of each result."""
    encoded_df = encode_texts(_read_texts(spark, data_dir), RANKS).withColumns(
        {
            "n_tokens": expr(f"length(ids) DIV {ID_TYPE.itemsize}"),
            "ids_sha256": sha2("ids", 256),
        }
    )
    decoded_df = decode_ids(encoded_df, RANKS)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
