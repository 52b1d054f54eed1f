"""Distributed computation of the log likelihood and its derivatives for each regression iteration.

Rows are grouped into cells by `group` (which model they train), `level` (which intercept they use) and `label`.
Their `copies` array holds a frequency weight for each variant of the model, such as a fold or a resample.
Tasks compute partial sums of the log likelihood and its derivatives per cell and variant, and Spark merges them.
All groups and variants therefore share one pass, and a large group does not cause partition skew.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from ebbline.session import register_pickle_by_value
from ebbline.sources.scratch import checkpoint

register_pickle_by_value(__name__)

CELL_COLUMNS = ("group", "level", "label")

# Only the sums of a pass are collected to the driver. Above this limit, variants are split across separate passes.
MAX_SUMS = 30_000_000

# Each cell has its own coefficients, so this bounds the size of one variant's models.
MAX_CELLS = 500_000

# Rows are grouped by cell this many Arrow batches at a time, and stored in blocks small enough for a CPU cache.
_BATCHES_PER_CHUNK = 16
_VALUES_PER_BLOCK = 24_000

_CELL_SCHEMA = "group STRING, level STRING, label BIGINT"

Cell = tuple[str, str, int]
Coefficients = Mapping[tuple[str, str], np.ndarray]

# Maps a linear predictor and a label to the log likelihood, its gradient and its curvature (negative second derivative).
Link = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LikelihoodSums(NamedTuple):
    """Sums over rows, stored along the last axis of `packed`. `width` counts the intercept and the covariates."""

    packed: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        return self.packed[..., 0]

    @property
    def log_likelihood(self) -> np.ndarray:
        return self.packed[..., 1]

    @property
    def gradient(self) -> np.ndarray:
        return self.packed[..., 2 : 2 + self.width]

    @property
    def information(self) -> np.ndarray:
        """The symmetric information matrix, rebuilt from its packed upper triangle."""
        row_idx, col_idx = np.triu_indices(self.width)
        matrix = np.empty((*self.packed.shape[:-1], self.width, self.width))
        matrix[..., row_idx, col_idx] = matrix[..., col_idx, row_idx] = self.packed[
            ..., 2 + self.width :
        ]
        return matrix


class TrainingSet:
    """Training rows packed into dense single-cell blocks, and the variants evaluated together in each pass."""

    def __init__(self, blocks: DataFrame, width: int, variants: range):
        self._blocks = blocks
        self.width = width
        self.variants = variants

    def sums(
        self, link: Link, coefficients: Coefficients | None = None
    ) -> dict[Cell, LikelihoodSums]:
        """Compute the likelihood sums for each cell, with one row per variant.

        `coefficients` has one row per variant for each group and level; cells without an entry are skipped.
        If it is omitted, all coefficients are 0.
        """
        sum_partition = partial(
            _sum_blocks,
            width=self.width,
            variants=self.variants,
            link=link,
            coefficients=coefficients,
        )
        totals = (
            self._blocks.mapInArrow(
                sum_partition, f"{_CELL_SCHEMA}, sums ARRAY<DOUBLE>"
            )
            .groupBy(*CELL_COLUMNS)
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
            .limit(MAX_CELLS + 1)
            .toArrow()
        )
        if len(totals) > MAX_CELLS:
            raise ValueError(
                f"more than {MAX_CELLS} combinations of group, level and label; merge rare levels"
            )
        packed = (
            sums.values.to_numpy().reshape(len(self.variants), -1)
            for sums in totals["sums"]
        )
        return {
            cell: LikelihoodSums(sums, self.width)
            for cell, sums in zip(_iter_cells(totals), packed)
        }


def build_training_sets(
    rows: DataFrame, covariates: Sequence[str], variants: int
) -> list[TrainingSet]:
    """Split the variants into as few training sets as MAX_SUMS allows.

    The rows are converted to NumPy blocks once and checkpointed.
    """
    width = len(covariates) + 1
    schema = f"{_CELL_SCHEMA}, design BINARY, copies BINARY, copies_type STRING"
    blocks = checkpoint(
        rows.mapInArrow(partial(_pack_dense_blocks, covariates=covariates), schema)
    )
    num_cells = blocks.select(*CELL_COLUMNS).distinct().count() if variants > 1 else 1
    variants_per_set = max(MAX_SUMS // (max(num_cells, 1) * width**2), 1)
    return [
        TrainingSet(blocks, width, range(variants)[start : start + variants_per_set])
        for start in range(0, variants, variants_per_set)
    ]


def logit(
    predictor: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sign = 2 * label - 1
    margin = sign * predictor
    exp_term = np.exp(-np.abs(margin))
    error_probability = np.where(margin > 0, exp_term, 1) / (1 + exp_term)
    return (
        np.minimum(margin, 0) - np.log1p(exp_term),
        sign * error_probability,
        exp_term / (1 + exp_term) ** 2,
    )


def cloglog(
    predictor: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rate = np.exp(np.clip(predictor, -300, 300))
    if label == 0:
        return -rate, -rate, rate
    hazard = -np.expm1(-rate)
    gradient = rate * np.exp(-rate) / hazard
    return np.log(hazard), gradient, gradient * (rate / hazard - 1)


def cloglog_expected(
    predictor: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `cloglog`, but use the expected (Fisher) information as the curvature, as needed for standard errors."""
    outcomes = cloglog(predictor, 0), cloglog(predictor, 1)
    return *outcomes[label][:2], -outcomes[0][1] * outcomes[1][1]


def _pack_dense_blocks(
    batches: Iterator[pa.RecordBatch], covariates: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        rows = pa.Table.from_batches(chunk)
        design = np.column_stack(
            [np.ones(len(rows)), *(rows[name].to_numpy() for name in covariates)]
        )
        copies = (
            rows["copies"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        indexed_rows = rows.append_column("row", [np.arange(len(rows))])
        rows_by_cell = indexed_rows.group_by(CELL_COLUMNS, use_threads=False).aggregate(
            [("row", "list")]
        )
        block_size = 1 + _VALUES_PER_BLOCK // (design.shape[1] + copies.shape[1])
        blocks = [
            (
                *cell,
                design[block_indices].tobytes(),
                copies[block_indices].tobytes(),
                copies.dtype.str,
            )
            for cell, row_indices in zip(
                _iter_cells(rows_by_cell), rows_by_cell["row_list"]
            )
            for block_indices in np.array_split(
                row_indices.values.to_numpy(), 1 + len(row_indices) // block_size
            )
        ]
        yield pa.record_batch(
            dict(zip((*CELL_COLUMNS, "design", "copies", "copies_type"), zip(*blocks)))
        )


def _sum_blocks(
    batches: Iterator[pa.RecordBatch],
    width: int,
    variants: range,
    link: Link,
    coefficients: Coefficients | None,
) -> Iterator[pa.RecordBatch]:
    row_idx, col_idx = np.triu_indices(width)
    totals = {}
    for batch in batches:
        for cell, block in zip(_iter_cells(batch), batch.to_pylist()):
            if coefficients is not None and cell[:2] not in coefficients:
                continue
            design = np.frombuffer(block["design"]).reshape(-1, width)
            copies = np.frombuffer(block["copies"], block["copies_type"]).reshape(
                len(design), -1
            )
            copies = copies[:, variants.start : variants.stop].astype(float)
            predictor = (
                np.zeros((len(design), 1))
                if coefficients is None
                else design @ coefficients[cell[:2]].T
            )
            log_likelihood, gradient, curvature = (
                copies * term for term in link(predictor, cell[2])
            )
            products = design[:, row_idx] * design[:, col_idx]
            sums = np.column_stack(
                [
                    copies.sum(0),
                    log_likelihood.sum(0),
                    gradient.T @ design,
                    curvature.T @ products,
                ]
            )
            totals[cell] = totals.get(cell, 0) + sums
    if totals:
        yield pa.record_batch(
            {
                **dict(zip(CELL_COLUMNS, zip(*totals))),
                "sums": [sums.ravel() for sums in totals.values()],
            }
        )


def _iter_cells(rows: pa.Table | pa.RecordBatch) -> Iterator[Cell]:
    return zip(*(rows[name].to_pylist() for name in CELL_COLUMNS))
