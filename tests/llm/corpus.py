"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.sources.frames import create_small_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü wa".split()

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = """
    all blocks before cell component component_id digest document fingerprint id identity labels offset payload
    predicted removed row score sequence_id spans start thread turn""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in nine-word sentences. Texts with different seeds share no phrases."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices(SYLLABLES, k=3)) + "." * (i % 9 == 8) for i in range(num_words)
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with extra columns that every operator must ignore."""
    return add_clashing_columns(
        create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Return rows covering null, empty and blank texts, a null id, a duplicate row, and an id with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (None, text),
        (903, text),
        (903, text),
        (904, text),
        (904, "so"),
    ]
