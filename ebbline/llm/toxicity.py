"""A toxicity classifier trained to reduce bias against texts that mention identity terms.

Toxic text often names a group of people, so a standard classifier learns to treat the name itself as toxic. Here each
labelled sentence with an identity term is paired with copies in which that term is replaced by another, and the squared
difference between their log odds is added to the loss: counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on binary features: words, word stems, and stems shared by two distinct words.
An insult therefore has the same weight regardless of document length, and stems generalise to its unseen forms.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.arrays import (
    rebatch_by_text_size,
    distinct,
    to_list_array,
    lookup_indices,
    extract_words,
)
from ebbline.llm.columns import sanitize_text
from ebbline.sources.scratch import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_FEATURES = 4096
FAIRNESS_WEIGHT = 1.0

# Neutral terms for groups of people. The last two name no group and anchor the others to a zero-weight word.
IDENTITY_TERMS = tuple("""
    woman women man men female male girl girls boy boys transgender nonbinary
    gay lesbian bisexual queer homosexual heterosexual straight
    muslim muslims jewish jews christian christians catholic hindu buddhist sikh atheist
    black white asian african european latino latina hispanic arab indigenous
    american mexican chinese indian immigrant immigrants refugee refugees
    blind deaf disabled autistic elderly young
    some these
    """.split())

# A stem is a word prefix. The feature `idio*` matches any word with that stem; `idio**` requires two distinct words.
# Short words are padded, since the ridge penalty would otherwise favour long words, whose weight spans more features.
_STEM_LETTERS = (4, 5, 6, 7)
_IN_ONE_WORD, _IN_TWO_WORDS = "*", "**"

_COUNTERFACTUALS_PER_MENTION = 4
_COUNTERFACTUALS_PER_BATCH = 2048
_CONTEXT_CHARACTERS = 120
_SENTENCE_END = re.compile(r"[.!?\n]+")

# A feature must more than double the odds of toxicity and pass a likelihood-ratio test (G-test) at p = 0.001.
_MIN_ODDS_RATIO = 2
_MIN_G_STATISTIC = 10.83

_RIDGE_PENALTY = 0.03
_TRAINING_STEPS = 400


class FeatureVocabulary(NamedTuple):
    """A model's word and stem features. A feature's id is its index in `names`."""

    names: pa.Array

    @property
    def size(self) -> int:
        return len(self.names)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature id) pairs as two parallel arrays."""
        words, text_indices = extract_words(texts)
        # Every feature of a word starts with its shortest stem, so a single lookup filters out most words.
        stems, vocab_stems = (
            pc.utf8_slice_codeunits(values, 0, min(_STEM_LETTERS))
            for values in (words, self.names)
        )
        is_candidate = (
            lookup_indices(stems, pc.ascii_rtrim_whitespace(vocab_stems)) >= 0
        )
        names, text_indices, name_indices = _extract_features(
            words.filter(is_candidate), text_indices[is_candidate]
        )
        ids = lookup_indices(names, self.names)[name_indices]
        return np.divmod(
            np.sort(text_indices[ids >= 0] * self.size + ids[ids >= 0]),
            max(self.size, 1),
        )

    def of(self, texts: pa.Array) -> pa.ListArray:
        text_indices, feature_ids = self.find(texts)
        return to_list_array(
            feature_ids.astype(np.int32),
            np.bincount(text_indices, minlength=len(texts)),
        )


class ToxicityModel(NamedTuple):
    features: FeatureVocabulary
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        log_odds = [np.empty(0)]
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            text_indices, feature_ids = self.features.find(batch["text"])
            log_odds.append(
                self.intercept
                + np.bincount(text_indices, self.weights[feature_ids], len(batch))
            )
        return _sigmoid(np.concatenate(log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Apply `predict` to a column. Null or empty text scores the same as text with no known features."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return toxicity(sanitize_text(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    fairness: float = FAIRNESS_WEIGHT,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `doc_id`, where the `toxic` label is 1 or 0.

    At most `max_examples` labels are sampled by a hash of the id. Spark selects the `max_features` most predictive
    words and stems, and only feature ids are collected to the driver for fitting. `fairness` is the penalty for a
    squared logit difference of 1 on one mention, in units of one example's loss; 0 disables it.

    Rows with a null label or id are ignored. An id with conflicting labels is treated as toxic, and texts sharing an
    id are deduplicated to the lexicographically greatest. With no examples every text scores 0.5; with a single
    class, every text scores the smoothed class prior.
    """
    examples = _sample_examples(docs, labels, max_examples)
    features = _select_features(examples, max_features, identity_terms)
    pattern_counts = (
        examples.mapInArrow(
            partial(_featurise, features), "features ARRAY<INT>, toxic BOOLEAN"
        )
        .groupBy("features")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("texts"))
    )
    diff_counts = (
        examples.mapInArrow(
            partial(_counterfactual_feature_diffs, features, identity_terms),
            "lost ARRAY<INT>, gained ARRAY<INT>",
        )
        .groupBy("lost", "gained")
        .count()
    )
    return ToxicityModel(
        features,
        *_fit(
            _collect_sorted(pattern_counts),
            _collect_sorted(diff_counts),
            features.size,
            fairness,
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= threshold, else 0), keeping null and duplicate ids."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below the threshold."""
    return docs.filter(model.score() < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    deduped_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    joined = docs.select("doc_id", "text").join(
        broadcast(deduped_labels.limit(max_examples)), "doc_id"
    )
    return materialize(
        joined.groupBy("doc_id", "toxic")
        .agg(sanitize_text(F.max("text")).alias("text"))
        .drop("doc_id")
    )


def _select_features(
    examples: DataFrame, max_features: int, identity_terms: Sequence[str]
) -> FeatureVocabulary:
    """Select the features that are significantly more frequent in toxic texts, using a G-test."""
    total_toxic, total_texts = examples.agg(count_if("toxic"), count("*")).first()
    toxic, texts = col("toxic"), col("texts")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            zeroifnull(n * log(try_divide(n, trials)))
            for n in (successes, trials - successes)
        )

    other_toxic = total_toxic - toxic
    other_texts = total_texts - texts
    exceeds_min_odds_ratio = toxic * (
        other_texts - other_toxic
    ) > _MIN_ODDS_RATIO * other_toxic * (texts - toxic)
    alt_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        other_toxic, other_texts
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(total_toxic), lit(total_texts))
    )
    # Two forms of an identity term can occur in different sentences, where per-sentence pairing cannot penalise them.
    excluded = sorted(
        {
            term[:length] + _IN_TWO_WORDS
            for term in identity_terms
            for length in _STEM_LETTERS
        }
    )
    top_features = (
        examples.mapInArrow(
            _count_features, "feature STRING, toxic BIGINT, texts BIGINT"
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(texts).alias("texts"))
        .filter(
            exceeds_min_odds_ratio
            & (g_statistic >= _MIN_G_STATISTIC)
            & ~col("feature").isin(excluded)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    return FeatureVocabulary(
        pa.array([row.feature for row in top_features.collect()], pa.string())
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        names, text_indices, name_indices = _extract_features(
            *extract_words(batch["text"])
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        toxic, texts = (
            np.bincount(idx, minlength=len(names))
            for idx in (name_indices[is_toxic[text_indices]], name_indices)
        )
        yield pa.record_batch(
            {"feature": names, "toxic": toxic, "texts": texts}
        ).filter(texts > 0)


def _extract_features(
    words: pa.Array, text_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the feature names, followed by the distinct (text index, name index) pairs as two parallel arrays."""
    encoded = words.cast(pa.string()).dictionary_encode()
    stride = max(len(encoded.dictionary), 1)
    text_indices, word_indices = np.divmod(
        distinct(text_indices * stride + encoded.indices.to_numpy()), stride
    )
    names = [encoded.dictionary]
    pairs = [(text_indices, word_indices)]
    for length in _STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, length
        ).dictionary_encode()
        keys = np.sort(text_indices * stride + stems.indices.to_numpy()[word_indices])
        for suffix, matched_keys in (
            (_IN_ONE_WORD, keys),
            (_IN_TWO_WORDS, keys[1:][keys[1:] == keys[:-1]]),
        ):
            stem_text_indices, stem_indices = np.divmod(distinct(matched_keys), stride)
            pairs.append((stem_text_indices, stem_indices + sum(map(len, names))))
            names.append(
                pc.binary_join_element_wise(
                    pc.utf8_rpad(stems.dictionary, length), suffix, ""
                )
            )
    return pa.concat_arrays(names), *map(np.concatenate, zip(*pairs))


def _featurise(
    features: FeatureVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {"features": features.of(batch["text"]), "toxic": batch["toxic"]}
        )


def generate_counterfactuals(
    text: str, terms: Sequence[str] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield pairs of a lower-cased sentence and a copy with one identity term replaced by a term chosen by hash.

    Every mention is replaced. Long sentences are truncated to a context window around each mention, so the output
    for unpunctuated text grows linearly rather than quadratically. Yields nothing if `terms` is empty.
    """
    if not terms:
        return
    pattern = re.compile(_build_terms_pattern(terms))
    for sentence in _SENTENCE_END.split(text.lower()):
        for mention in pattern.finditer(sentence):
            before = sentence[
                max(mention.start() - _CONTEXT_CHARACTERS, 0) : mention.start()
            ]
            after = sentence[mention.end() : mention.end() + _CONTEXT_CHARACTERS]
            original = before + mention[0] + after
            hash_offset = zlib.crc32(original.encode(), mention.start())
            for i in range(_COUNTERFACTUALS_PER_MENTION):
                replacement = terms[
                    (hash_offset + i * len(terms) // _COUNTERFACTUALS_PER_MENTION)
                    % len(terms)
                ]
                yield original, before + replacement + after


def _build_terms_pattern(terms: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(map(re.escape, terms))})\b"


def _counterfactual_feature_diffs(
    features: FeatureVocabulary, terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the features each counterfactual removes and adds. Shared features cancel out of the logit difference."""
    for batch in rebatch_by_text_size(batches):
        matching_texts = batch["text"].filter(
            pc.match_substring_regex(
                batch["text"], _build_terms_pattern(terms), ignore_case=True
            )
        )
        pairs = (
            pair
            for text in matching_texts.to_pylist()
            for pair in generate_counterfactuals(text, terms)
        )
        while chunk := list(islice(pairs, _COUNTERFACTUALS_PER_BATCH)):
            sentences = pa.array(
                [sentence for pair in chunk for sentence in pair], pa.string()
            )
            feature_sets = [set(ids) for ids in features.of(sentences).to_pylist()]
            changed = [
                (old, new)
                for old, new in zip(feature_sets[::2], feature_sets[1::2])
                if old != new
            ]
            yield pa.record_batch(
                {
                    "lost": pa.array(
                        [sorted(old - new) for old, new in changed],
                        pa.list_(pa.int32()),
                    ),
                    "gained": pa.array(
                        [sorted(new - old) for old, new in changed],
                        pa.list_(pa.int32()),
                    ),
                }
            )


def _collect_sorted(df: DataFrame) -> pa.Table:
    """Collect rows in a deterministic order so that floating-point sums do not depend on partitioning."""
    return (
        df.withColumn("order", xxhash64(to_json(struct("*"))))
        .toArrow()
        .sort_by("order")
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix built from each row's list of non-zero column indices."""

    def __init__(self, column_indices: pa.ChunkedArray, width: int):
        self._rows = pc.list_parent_indices(column_indices.combine_chunks()).to_numpy()
        self._columns = pc.list_flatten(column_indices.combine_chunks()).to_numpy()
        self._shape = len(column_indices), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._shape[1])


def _fit(
    patterns: pa.Table, diffs: pa.Table, num_features: int, fairness: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the ridge and logit pairing penalties with Adam.

    Weights are constrained to be non-negative, so padding a text with benign words cannot lower its score.
    """
    design_matrix, removed, added = (
        _SparseBinaryMatrix(ids, num_features)
        for ids in (patterns["features"], diffs["lost"], diffs["gained"])
    )
    toxic_counts = patterns["toxic"].to_numpy()
    text_counts = patterns["texts"].to_numpy()
    pair_weights = (
        2 * fairness * diffs["count"].to_numpy() / _COUNTERFACTUALS_PER_MENTION
    )

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        residuals = (
            text_counts * _sigmoid(intercept + design_matrix.times(weights))
            - toxic_counts
        )
        weighted_logit_diffs = pair_weights * (
            removed.times(weights) - added.times(weights)
        )
        pairing_grad = removed.transposed_times(
            weighted_logit_diffs
        ) - added.transposed_times(weighted_logit_diffs)
        # A pseudocount of one per class keeps the intercept finite.
        prior_grad = 2 * _sigmoid(intercept) - 1
        return np.append(
            design_matrix.transposed_times(residuals)
            + pairing_grad
            + _RIDGE_PENALTY * weights,
            residuals.sum() + prior_grad,
        )

    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = 0.2 * (1 - step / _TRAINING_STEPS)
        params -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
