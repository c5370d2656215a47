"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including any extra ones.

Every stage processes full texts of any length, accepts nulls in the id and other columns, and
returns empty output for empty input. Rows are duplicates if both id and text match.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, struct

from gridgauge.llm import exact_dedup, order_minhash, packing, paragraph_dedup, quality
from gridgauge.llm.rows import row_key, deduplicate_excluding_keys
from gridgauge.llm.storage import stored, vocabulary_path
from gridgauge.llm.tables import BPE_TOKENIZER, load
from gridgauge.llm.tasks import text_or_empty
from gridgauge.session import build_session
from gridgauge.sinks.workspace import cleaned_up, drop_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the decision trees trained on the labels.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = quality.fit_quality_model(docs, load(spark, data_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty, non-null ids take precedence, and duplicate rows are collapsed.
    """
    duplicates = exact_dedup.exact_copies(docs).where(~col("kept"))
    key = struct("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    return deduplicate_excluding_keys(
        docs, key, duplicates.select(struct("doc_id", "text_sha256"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null, empty and blank texts form one cluster. Non-null ids take precedence, ties on id are
    broken by a hash of the text, and duplicate rows are collapsed.
    """
    duplicates = order_minhash.near_copies(docs).where(~col("kept"))
    return deduplicate_excluding_keys(docs, row_key(), duplicates.select("row_key"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove paragraphs and substrings seen in earlier documents, and drop documents left empty.

    Texts that were already null or empty are kept, as are duplicate rows. `n_chars` is recomputed.
    """
    deduplicated = paragraph_dedup.deduplicate_document_content(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with token ids, into 4096-token sequences.

    A null or empty text yields only the EOS token. Duplicate rows are packed once per occurrence.
    """
    chunks = packing.pack_documents(docs, vocabulary_path(BPE_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each output as Parquet."""
    docs = source = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stored(stage(spark, docs, data_dir), name)
        if docs is not source:
            drop_materialized(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline on a directory of Parquet tables and write packed chunks to a new one."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run in this process"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session(args.local)
    with cleaned_up(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
