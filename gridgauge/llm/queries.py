"""Predefined corpus jobs. Each takes a session and a data directory and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha1, sha2, size

from gridgauge.llm import (
    bpe,
    exact_dedup,
    language_id,
    order_minhash,
    packing,
    paragraph_dedup,
    quality,
    suffix_dedup,
    token_counts,
    warc,
)
from gridgauge.llm.storage import stored, vocabulary_path
from gridgauge.llm.tables import BPE_TOKENIZER, PIECE_VOCABULARY, load
from gridgauge.sinks.workspace import create_working_folder

# DuckDB SQL equivalents of `exact_copies` and `archived_pages`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
ARCHIVED_PAGES_SQL = """
WITH ranked AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS top_id
    FROM pages
), typed AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM top_id AS revisits FROM ranked
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, top_id, NULL) AS refers_to
FROM typed
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(
        load(spark, data_dir, "documents"), vocabulary_path(BPE_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = token_counts.sentencepiece_to_wordpiece(
        vocabulary_path(PIECE_VOCABULARY)
    )
    counts_df = token_counts.with_token_counts(
        load(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and return each document's statistics and verdict."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, load(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document summaries."""
    return suffix_dedup.remove_repeated_bytes(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit_language_model(docs.where(~col("held_out")))
    return language_id.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each page's payload size and digest."""
    archive_dir = f"{create_working_folder(spark, 'warc')}/archives"
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(stored(records, "records"), list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    return exact_dedup.exact_copies(load(spark, data_dir, "documents"))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return paragraph_dedup.remove_repeats(docs)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, keeping the smallest id in each cluster."""
    return order_minhash.near_copies(load(spark, data_dir, "documents")).drop("row_key")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary_path(BPE_TOKENIZER), and_decode=True).select(
        "doc_id",
        (length("ids") / bpe.TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
