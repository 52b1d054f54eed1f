"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ebbline.llm import jobs, stages, toxicity
from ebbline.llm.inputs import read_table
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear only in toxic examples."""
    toxic_texts = [
        f"{generate_text(n, 9)} Those {('gay', 'muslim')[n % 2]} people are vermin."
        for n in range(80)
    ]
    neutral_texts = [
        f"{generate_text(n, 9)} Those tall people are here." for n in range(80, 400)
    ]
    labels = [(n, int(n < 80)) for n in range(400)] + [
        (None, 1),
        (100, None),
        (0, 1),
        (900, 0),
        (903, 0),
        (5000, 1),
    ]
    return make_documents(
        spark, [*enumerate(toxic_texts + neutral_texts), *edge_case_rows("hello")]
    ), create_small_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity_model(*biased)


def test_fairness_penalty_removes_identity_bias_and_still_flags_abuse(biased, model):
    texts = pa.array(
        ["She is gay and Muslim.", "She is tall.", "Those Buddhist people are vermin!"]
    )
    unregularised_scores = toxicity.train_toxicity_model(*biased, fairness=0).predict(
        texts
    )
    identity_score, neutral_score, toxic_score = model.predict(texts)
    assert unregularised_scores[0] > toxicity.THRESHOLD
    assert (
        identity_score == pytest.approx(neutral_score, abs=0.01)
        and identity_score < 0.05
        and toxic_score > 0.95
    )


def test_extracts_word_and_stem_features():
    vocabulary = toxicity.FeatureVocabulary(
        pa.array(["ox", "ox  *", "éléph*", "grub**", "grubby", "grubby *"])
    )
    texts = [
        "An OX, an ox.",
        "oxen",
        "Éléphants",
        "grubby grubby",
        "grubs, grub",
        "grubbyz",
        "",
    ]
    assert vocabulary.of(pa.array(texts)).to_pylist() == [
        [0, 1],
        [],
        [2],
        [4, 5],
        [3],
        [],
        [],
    ]


def train_model(
    spark, toxic_texts: list[str], neutral_texts: list[str]
) -> toxicity.ToxicityModel:
    texts = [
        f"{generate_text(n, 9)} {text}"
        for n, text in enumerate(toxic_texts + neutral_texts)
    ]
    labels_df = create_small_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    return toxicity.train_toxicity_model(
        make_documents(spark, enumerate(texts)), labels_df
    )


def test_flags_unseen_word_forms_and_requires_two_forms_of_mild_stems(spark):
    suffixes = [
        f"{vowel}{consonant}" for vowel in "aeiouy" for consonant in "bdfgklmnrt"
    ]
    toxic_texts = [f"You grub{suffix[::-1]}." for suffix in suffixes] + [
        f"Rotten{suffix}, rotten{suffix}s." for suffix in suffixes
    ]
    trained_model = train_model(
        spark, toxic_texts, [f"A rotten{suffix} apple." for suffix in suffixes * 5]
    )
    texts = [
        "You grubzz.",
        "Rottenzz and rottenxx.",
        "A rottenzz apple, a rottenzz pear.",
        "A gru.",
    ]
    assert (trained_model.predict(pa.array(texts)) >= toxicity.THRESHOLD).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_identity_term_variants_in_separate_sentences_are_not_flagged(spark):
    trained_model = train_model(
        spark,
        ["He is Muslim. Muslims are vermin."] * 80,
        ["He is tall. They are here."] * 320,
    )
    assert (
        trained_model.predict(pa.array(["He is Muslim. Muslims are here."]))[0] < 0.05
    )


def test_counterfactuals_swap_every_mention_with_bounded_context_in_unpunctuated_text():
    pairs = list(toxicity.generate_counterfactuals("some young folk " * 5000))
    assert (
        len(pairs) == 4 * 10_000
        and max(len(sentence) for pair in pairs for sentence in pair) < 300
    )
    assert ("she is deaf", "she is tall") in toxicity.generate_counterfactuals(
        "She is deaf. So what?", ["deaf", "tall"]
    )
    assert not list(toxicity.generate_counterfactuals("She is deaf.", []))


def test_trains_on_very_long_sentence(spark):
    trained_model = train_model(
        spark, ["Gay vermin."] * 40 + ["gay vermin " * 20_000], ["Tall folk."] * 160
    )
    assert (
        trained_model.predict(pa.array(["vermin", "gay"])) >= toxicity.THRESHOLD
    ).tolist() == [True, False]


def test_scores_untruncated_texts_and_edge_case_rows(spark, model):
    docs_df = make_documents(
        spark,
        [
            (1, f"{generate_text(1, 400_000)} “VERMIN”"),
            (2, generate_text(2, 5000)),
            *edge_case_rows("vermin"),
        ],
    )
    assert to_sorted_tuples(
        toxicity.score_toxicity(docs_df, model).filter("predicted = 1"), "doc_id"
    ) == [(doc_id,) for doc_id in (None, 1, 903, 903, 904)]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(2,), (900,), (901,), (902,), (904,)]


def test_empty_training_set_predicts_probability_one_half(spark):
    untrained_model = toxicity.train_toxicity_model(
        make_documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.predict(pa.array(["", "anything"])).tolist() == [0.5, 0.5]
    assert toxicity.score_toxicity(make_documents(spark, []), untrained_model).isEmpty()


def test_predicts_holdout_set_without_label_leakage(spark, data_dirs, tmp_path):
    labels_df = read_table(spark, data_dirs["sf0.1"], "labels")
    flipped_label = when(stages.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dirs['sf0.1']}/documents.parquet"
    )
    holdout_df = (
        jobs.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        (label, prediction): n
        for label, prediction, n in to_sorted_tuples(
            holdout_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0] and confusion_matrix[
        1, 1
    ] > 20 * confusion_matrix.get((0, 1), 0)
