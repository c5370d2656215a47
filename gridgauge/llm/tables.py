"""Corpus table schemas and loading. Each table is a Parquet file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# File names in the tokenizer directory.
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and apply the table's schema. Missing columns are null."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").to(
        StructType.fromDDL(TABLE_SCHEMAS[name])
    )
