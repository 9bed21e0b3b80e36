"""Predefined queries that run each corpus operator on a full table at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    sha1,
    sha2,
    size,
)

from orderloom.llm.host_quality import (
    apply_host_scores,
    apply_quality_rules,
    score_hosts,
)
from orderloom.llm.language import fit_language_model, identify_language
from orderloom.llm.minhash import SimilarityConfig
from orderloom.llm.near_duplicates import near_duplicate_groups
from orderloom.llm.neighbours import find_nearest_neighbours, select_valid_vectors
from orderloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from orderloom.llm.piece_model import SentencePieceModel
from orderloom.llm.pii import detect_pii
from orderloom.llm.secret_scan import SECRET_PATTERNS, detect_secrets
from orderloom.llm.spans import listing, filter_by_kind
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.unigram import encode_pieces
from orderloom.llm.warc import read_records, write_archive
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import ScratchDir

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def get_reference_sql(query: str) -> str:
    """Return the DuckDB reference SQL for a query in this module. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. Processing is CPU-heavy, so a table too small to split is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopFiles(spark, data_dir).size_bytes(_path(data_dir, "documents"))
        < parallelism * MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the 1024-token training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to sequences, replacing their token ids with a checksum."""
    return pack_chunks(
        _chunk_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity=MAX_SEQUENCE_LENGTH,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens, including their token ids."""
    return assemble_sequences(
        pack_chunks(_chunk_documents(docs), capacity=MAX_SEQUENCE_LENGTH)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept, based on those signals and its host's score."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    quality_df = ScratchDir(spark).save(apply_quality_rules(docs).drop("text"))
    scored_df = apply_host_scores(quality_df, score_hosts(quality_df))
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the 20 nearest of all embeddings by inner product."""
    return find_nearest_neighbours(
        select_valid_vectors(read_table(spark, data_dir, "embeddings")),
        col("vec_id") % 20 == 0,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the metadata of each record."""
    records = read_records(
        write_archive(
            read_table(spark, data_dir, "pages"), ScratchDir(spark).new_path()
        )
    )
    return records.select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    return _build_span_report(
        detect_pii(read_documents(spark, data_dir)), ["email", "ip", "card", "phone"]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _build_span_report(
        detect_secrets(read_documents(spark, data_dir)), list(SECRET_PATTERNS)
    )


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    model = SentencePieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    encoded_df = encode_pieces(read_documents(spark, data_dir), model, verify=True)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        "round_trip",
    )


def _chunk_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        capacity=MAX_SEQUENCE_LENGTH,
        end_id=EOS_TOKEN_ID,
    )


def _build_span_report(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and a listing of all its spans."""
    spans = col("spans")
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listing(filter_by_kind(spans, *base_kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
