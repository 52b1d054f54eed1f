"""Read corpus tables, stored as `<name>.parquet` in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "messages": "message_id BIGINT, sent_at TIMESTAMP, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
