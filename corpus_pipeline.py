"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm import stages
from ebbline.llm.inputs import read_table
from ebbline.sources.scratch import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing plan for the remaining chunks.

    Each stage's output is materialized as Parquet in shared storage before the next stage reads it, so losing an
    executor recomputes at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
