"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory with the labels and benchmark.
Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from ebbline.llm import decontamination, packing, pii, simhash, tokens, toxicity
from ebbline.llm.inputs import read_table

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, build_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Texts without words form one group, as do identical rows."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, load_benchmark_items(spark, data_dir))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII and recompute `n_chars` for each text that changed. No rows are dropped."""
    masked = pii.mask_pii(docs.select(struct("*").alias("before"), "text"))
    original, text = col("before"), col("text")
    updates = {
        "text": text,
        "n_chars": when(text != original["text"], length(text)).otherwise(
            original["n_chars"]
        ),
    }
    return masked.select(
        *(updates.get(name, original[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's placement and token checksum.

    A null or empty text produces a single EOS token.
    """
    chunks = tokens.tokenize(
        docs, tokens.tokenizer_path(tokenizer), EOS_TOKEN_ID, sequence_tokens
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(checksummed, sequence_tokens)


def is_held_out() -> Column:
    """Return a predicate for the classifier's test split: a third of the documents, selected by a hash of the id."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, excluding the test split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))
