"""Jobs that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from ebbline.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    pii,
    quotations,
    simhash,
    stages,
    substrings,
    toxicity,
    warc,
)
from ebbline.llm.inputs import read_table
from ebbline.sources.scratch import scratch_path

# PII kinds that get their own count column in the audit.
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans and list them as `kind:start:end`, without exposing the matched values."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(list(COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans([recognizer.kind for recognizer in pii.RECOGNIZERS]).alias(
            "spans"
        ),
        array_max("spans.score").alias("top_score"),
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 20,
    k: int = neighbours.NEIGHBOURS,
) -> DataFrame:
    """Find the top `k` of all embeddings by inner product for each vector whose ID is a multiple of `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_by_inner_product(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels, and score every document."""
    model = stages.build_toxicity_model(spark, data_dir)
    scored_docs = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), model, threshold
    )
    return scored_docs.select(
        "doc_id", stages.is_held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_repeats(
    spark: SparkSession,
    data_dir: str,
    min_repeat_bytes: int = substrings.MIN_REPEAT_BYTES,
) -> DataFrame:
    """Deduplicate substrings across the corpus, keeping the first occurrence."""
    return substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_repeat_bytes=min_repeat_bytes
    )


def license_report(
    spark: SparkSession,
    data_dir: str,
    min_containment: float = licenses.MIN_CONTAINMENT,
) -> DataFrame:
    """Detect each document's licenses. The `base` columns cover exact phrase matches; others include templates."""
    scanned_docs = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), min_containment=min_containment
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives to the new directory `out_dir`, then read back and list the records."""
    archive_dir = out_dir or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    header_digest = substring_index("payload_digest", ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        coalesce(sha2("payload", 256), header_digest).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, max_turns: int = quotations.TURNS_PER_TRANSCRIPT
) -> DataFrame:
    """Reconstruct threads from quoted replies and return them as chat transcripts with the quotes removed."""
    return quotations.build_transcripts(
        quotations.link_replies(read_table(spark, data_dir, "messages")), max_turns
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_overlap: float = decontamination.MIN_OVERLAP
) -> DataFrame:
    """List the documents that contain a benchmark item, with their question and answer overlap."""
    docs = read_table(spark, data_dir, "documents")
    items = stages.load_benchmark_items(spark, data_dir)
    return decontamination.find_leaks(docs, items, min_overlap=min_overlap)


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = stages.TOKENIZER,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize all documents and pack their chunks into cost-balanced training sequences."""
    return stages.pack_sequences(
        spark,
        read_table(spark, data_dir, "documents"),
        data_dir,
        tokenizer,
        sequence_tokens,
    )
