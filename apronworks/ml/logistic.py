"""Logistic regression with one coefficient per aircraft, for a fleet of any size.

Spark ML broadcasts all coefficients on every pass and needs hundreds of passes on these unscaled
features. Newton's method needs about a dozen, but is only practical with few coefficients.

Each row has at most one active indicator per column, so rows are partitioned by the column with the
highest cardinality. Each task solves for the *local* coefficients of its own levels, given the *shared*
ones. Spark aggregates the resulting gradient and Hessian, and the Newton step updates only the shared
coefficients.

The full Hessian is computed only for the numeric features and the most frequent indicators. If dirty
text produces more shared levels than that, the step is solved by the conjugate gradient method, with
one pass over the data per iteration.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    create_map,
    exp,
    lit,
    try_element_at,
    when,
)

from apronworks.ml.classifiers import Classifier
from apronworks.ml.examples import Examples
from apronworks.ml.features import KEY, TRAIN, Encoding
from apronworks.operators.reshape import union_all
from apronworks.operators.segments import get_max_segment_rows
from apronworks.sources.scratch import materialize
from apronworks.sources.tables import create_literal_df, read_table, write_table
from apronworks.stats.labels import LABEL

LOGISTIC = "logistic_regression"

_MAX_FREQUENT_INDICATORS = 64
_TOLERANCE = 1e-10
_STEP_TOLERANCE = 1e-4

# Fitting takes many passes, so partitions should be small enough to cache but large enough to justify a task.
_FEWEST_TASK_ROWS = 1_000
_MOST_TASK_ROWS = 500_000


class _IndicatorLookup(NamedTuple):
    """Maps indicators to numeric values, using the ``frequent`` mapping and the ``rare`` lookup table.

    The first two columns of ``rare`` are the name and the value. ``slots`` lists the indices of the
    categorical columns that have rare indicators.
    """

    frequent: Mapping[str, float]
    rare: DataFrame
    slots: Sequence[int]

    def attach(
        self, df: DataFrame, columns: Sequence[str], default: float
    ) -> DataFrame:
        """Add ``_found``, an array of ``default`` followed by the value of each column's indicator."""
        input_cols, value_cols = df.columns, []
        literal_map = create_map(
            *(
                lit(part)
                for item in {"": default, **self.frequent}.items()
                for part in item
            )
        )
        for slot, name in enumerate(columns):
            candidates = [try_element_at(literal_map, col(name))]
            if slot in self.slots:
                # Rows with a frequent or null level use their own key as the join key to avoid skew.
                join_key = coalesce(
                    when(candidates[0].isNull(), col(name)), concat(lit("\0"), KEY)
                )
                lookup_df = self.rare.select(self.rare.columns[:2]).toDF(
                    f"_name{slot}", f"_number{slot}"
                )
                df = df.join(lookup_df, join_key == col(f"_name{slot}"), "left")
                candidates.append(col(f"_number{slot}"))
            value_cols.append(coalesce(*candidates, lit(default)))
        return df.select(*input_cols, array(lit(default), *value_cols).alias("_found"))


@dataclass(frozen=True, eq=False)
class LogisticModel(Classifier):
    """A fitted model: ``weights`` for the intercept and numeric features, and coefficients for the ``indicators``."""

    weights: Sequence[float]
    indicators: _IndicatorLookup

    def coefficients(self) -> DataFrame:
        """Return each ``feature`` and its ``coefficient``. Features unseen in training implicitly get 0.

        Indicators too rare to be inlined as literals in the query plan also have their column's ``slot``.
        """
        literal_rows = [
            *zip(["intercept", *self.encoding.numeric], self.weights),
            *self.indicators.frequent.items(),
        ]
        rare_df = self.indicators.rare
        return union_all(
            [
                create_literal_df(
                    rare_df.sparkSession,
                    literal_rows,
                    "feature string, coefficient double",
                ),
                rare_df,
            ]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the failure ``probability`` to encoded rows."""
        intercept, *weights = self.weights
        terms = [
            col(name) * weight for name, weight in zip(self.encoding.numeric, weights)
        ]
        log_odds = aggregate(
            "_found", sum(terms, lit(intercept)), lambda acc, term: acc + term
        )
        joined_df = self.indicators.attach(df, self.encoding.categorical, 0.0)
        return joined_df.select(
            *df.columns, (1 / (1 + exp(-log_odds))).alias("probability")
        )

    def _save_model(self, spark: SparkSession, folder: str) -> None:
        """Write the table ``<name>_coefficients``."""
        write_table(self.coefficients(), folder, f"{self.name}_coefficients")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, name: str = LOGISTIC
    ) -> "LogisticModel":
        """Load the model saved under ``name``."""
        encoding = Encoding.load(spark, folder, name)
        coef_df = read_table(spark, folder, f"{name}_coefficients")
        literal_coefs = dict(coef_df.filter("slot IS NULL").drop("slot").collect())
        weights = [
            literal_coefs.pop(feature) for feature in ("intercept", *encoding.numeric)
        ]
        rare_df = coef_df.filter("slot IS NOT NULL")
        slots = [row.slot for row in rare_df.select("slot").distinct().collect()]
        return cls(
            name, encoding, weights, _IndicatorLookup(literal_coefs, rare_df, slots)
        )


def fit_logistic(examples: Examples, max_iter: int = 1000) -> LogisticModel:
    """Minimise the total log loss plus an L2 penalty of half the squared coefficients, excluding the intercept."""
    examples.require_both_classes()
    spark = examples.rows.sparkSession
    encoding = examples.encoding
    num_rows = examples.count(TRAIN)
    local_slot, shared_levels = _find_shared_indicators(examples)
    num_numeric = 1 + len(encoding.numeric)
    num_shared = num_numeric + len(shared_levels)
    num_dense = num_numeric + min(len(shared_levels), _MAX_FREQUENT_INDICATORS)

    def build_lookup(values: Sequence, dtype: str) -> _IndicatorLookup:
        entries = [
            (feature, value, slot)
            for (slot, feature), value in zip(shared_levels, values)
        ]
        frequent = entries[:_MAX_FREQUENT_INDICATORS]
        rare = entries[_MAX_FREQUENT_INDICATORS:]
        rare_df = create_literal_df(
            spark, rare, f"feature string, coefficient {dtype}, slot int"
        )
        return _IndicatorLookup(
            {row[0]: row[1] for row in frequent},
            rare_df,
            sorted({row[2] for row in rare}),
        )

    # Index ``num_shared`` is a sentinel for "no shared indicator".
    indexed_df = build_lookup(range(num_numeric, num_shared), "int").attach(
        examples.part(TRAIN), encoding.categorical, num_shared
    )
    local_level = lit(None).cast("string")
    if local_slot is not None:
        local_level = when(
            col("_found")[1 + local_slot] == num_shared,
            col(encoding.categorical[local_slot]),
        )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, math.ceil(num_rows / _FEWEST_TASK_ROWS)),
        math.ceil(num_rows / _MOST_TASK_ROWS),
    )
    train_df = materialize(
        indexed_df.withColumn("level", local_level)
        .repartition(num_partitions, coalesce("level", KEY))
        .sortWithinPartitions("level")
        .select(
            LABEL, "level", array(lit(1.0), *encoding.numeric).alias("values"), "_found"
        )
    ).persist()
    try:
        weights = _fit_newton(train_df, num_shared, num_dense, max_iter)
        indicators = build_lookup(weights[num_numeric:].tolist(), "double")
        if local_slot is not None:
            local_df = materialize(
                _local_coefficients(train_df, weights).withColumn(
                    "slot", lit(local_slot)
                )
            )
            indicators = _IndicatorLookup(
                indicators.frequent,
                indicators.rare.union(local_df),
                [*indicators.slots, local_slot],
            )
    finally:
        train_df.unpersist()
    return LogisticModel(LOGISTIC, encoding, weights[:num_numeric].tolist(), indicators)


def _find_shared_indicators(
    examples: Examples,
) -> tuple[int | None, list[tuple[int, str]]]:
    """Return the slot of the highest-cardinality column, and the shared levels by descending frequency.

    That column's levels are local, except for those with too many rows for one task. All others are shared.
    """
    if not examples.encoding.categorical:
        return None, []
    indicators_df = examples.indicators().filter(col("train_rows") > 0)
    cardinalities = dict(indicators_df.groupBy("slot").count().collect())
    local_slot = max(sorted(cardinalities), key=cardinalities.get, default=0)
    max_rows = get_max_segment_rows(indicators_df.sparkSession, examples.count(TRAIN))
    shared_levels = indicators_df.filter(
        (col("slot") != local_slot) | (col("train_rows") > max_rows)
    ).collect()
    sorted_levels = sorted(
        shared_levels, key=lambda row: (-row.train_rows, row.feature)
    )
    return local_slot, [(row.slot, row.feature) for row in sorted_levels]


class _Block:
    """A batch of complete local levels, with their coefficients (``offsets``) solved given the shared weights.

    Code 0 means the row has no local level, and its offset is 0.
    """

    def __init__(self, table: pa.Table, weights: np.ndarray):
        self.values, self.places = (
            pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)
            for name in ("values", "_found")
        )
        levels = table["level"].combine_chunks().dictionary_encode()
        self.levels = levels.dictionary
        self.codes = levels.indices.fill_null(-1).to_numpy() + 1
        self.labels = table[LABEL].to_numpy()
        self.size = len(weights)

        shared_log_odds = self.times(weights)
        self.offsets = np.zeros(len(self.levels) + 1)
        step = np.ones(1)
        while np.abs(step).max() > _TOLERANCE:
            probability = _sigmoid(shared_log_odds + self.offsets[self.codes])
            gradient = np.bincount(self.codes, probability - self.labels) + self.offsets
            step = gradient / (
                np.bincount(self.codes, probability * (1 - probability)) + 1
            )
            step[0] = 0
            # Logarithmic damping keeps the Newton step on the log loss from overshooting.
            self.offsets -= np.sign(step) * np.log1p(np.abs(step))
        self.log_odds = shared_log_odds + self.offsets[self.codes]
        self.chance = _sigmoid(self.log_odds)
        self.variance = self.chance * (1 - self.chance)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``X @ vector``, where ``X`` is the design matrix of the shared features."""
        return self.values @ vector[: self.values.shape[1]] + np.append(vector, 0)[
            self.places
        ].sum(axis=1)

    def summed(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of the rows' shared features."""
        sums = np.bincount(
            self.places.ravel(),
            np.repeat(row_weights, self.places.shape[1]),
            self.size + 1,
        )[:-1]
        sums[: self.values.shape[1]] = row_weights @ self.values
        return sums

    def bend(self, delta: np.ndarray) -> np.ndarray:
        """Return each row's gradient change for a log-odds change ``delta``, with local coefficients re-optimised."""
        local_delta = np.bincount(self.codes, self.variance * delta) / (
            np.bincount(self.codes, self.variance) + 1
        )
        local_delta[0] = 0
        return self.variance * (delta - local_delta[self.codes])


def _fit_newton(
    train_df: DataFrame, num_shared: int, num_dense: int, max_iter: int
) -> np.ndarray:
    """Fit the shared coefficients by Newton's method, halving any step that increases the loss."""

    def compute_loss_and_derivatives(block: _Block) -> np.ndarray:
        one_hot = (
            block.places[:, :, None] == np.arange(block.values.shape[1], num_dense)
        ).any(axis=1)
        columns = np.hstack([block.values, one_hot]).T
        hessian = np.stack([block.bend(column) for column in columns]) @ columns.T
        loss = np.sum(np.logaddexp(0, block.log_odds) - block.labels * block.log_odds)
        loss += block.offsets @ block.offsets / 2
        gradient_and_diagonal = [
            block.summed(block.chance - block.labels),
            block.summed(block.variance),
        ]
        return np.concatenate([[loss], *gradient_and_diagonal, hessian.ravel()])

    penalty_mask = np.arange(num_shared) > 0
    weights = np.zeros(num_shared)
    step = np.zeros(num_shared)
    best_loss = np.inf
    for _ in range(max_iter):
        candidate = weights - step
        sums = _sum_block_terms(
            train_df,
            candidate,
            compute_loss_and_derivatives,
            1 + 2 * num_shared + num_dense**2,
        )
        (loss,), gradient, diagonal, dense_hessian = np.split(
            sums, [1, 1 + num_shared, 1 + 2 * num_shared]
        )
        loss += candidate[penalty_mask] @ candidate[penalty_mask] / 2
        if not np.isfinite(loss):
            raise ValueError(
                "cannot fit a logistic regression to features that are not finite"
            )
        if loss > best_loss * (1 + _TOLERANCE):
            step = step / 2
            continue
        weights = candidate
        best_loss = loss
        gradient = gradient + penalty_mask * candidate
        dense_hessian = dense_hessian.reshape(num_dense, num_dense) + np.diag(
            penalty_mask[:num_dense]
        )
        step = _newton_step(
            train_df, weights, gradient, dense_hessian, diagonal[num_dense:] + 1
        )
        if gradient @ step <= _TOLERANCE * loss:
            return weights - step
    return weights


def _newton_step(
    train_df: DataFrame,
    weights: np.ndarray,
    gradient: np.ndarray,
    dense_hessian: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Solve ``H @ step = gradient`` for the Hessian ``H`` by the preconditioned conjugate gradient method.

    The preconditioner uses the top-left block ``dense_hessian``, and ``diagonal`` for the other coefficients.
    """

    def precondition(vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(dense_hessian)])
        return np.concatenate([np.linalg.solve(dense_hessian, head), tail / diagonal])

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        product = _sum_block_terms(
            train_df,
            weights,
            lambda block: block.summed(block.bend(block.times(vector))),
            len(vector),
        )
        return product + np.append(0, vector[1:])

    step = np.zeros_like(gradient)
    residual = gradient
    direction = precondition(gradient)
    if not len(diagonal):
        return direction
    # Use a looser tolerance far from the optimum, where an inexact step works as well as an exact one.
    error = residual @ direction
    tolerance = error * np.clip(error, _STEP_TOLERANCE**2, 0.01)
    while error > tolerance:
        product = hessian_vector_product(direction)
        step_size = error / (direction @ product)
        step = step + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = residual @ precondition(residual)
        direction = precondition(residual) + error / prev_error * direction
    return step


def _sum_block_terms(
    train_df: DataFrame,
    weights: np.ndarray,
    terms_fn: Callable[[_Block], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``terms_fn``, which returns a vector of length ``size``, over all blocks in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(terms_fn, _solve_blocks(batches, weights)), np.zeros(size))
        yield pa.record_batch({"place": np.flatnonzero(sums), "term": sums[sums != 0]})

    totals = (
        train_df.mapInArrow(sum_partition, "place long, term double")
        .groupBy("place")
        .sum("term")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in totals.columns), size)


def _local_coefficients(train_df: DataFrame, weights: np.ndarray) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _solve_blocks(batches, weights):
            yield pa.record_batch(
                {"feature": block.levels, "coefficient": block.offsets[1:]}
            )

    return train_df.mapInArrow(solve_partition, "feature string, coefficient double")


def _solve_blocks(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[_Block]:
    """Yield solved blocks from a partition's batches, buffering the last level until all its rows are read."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        num_complete_rows = len(table) - (
            pc.sum(pc.equal(table["level"], table["level"][-1])).as_py() or 0
        )
        pending = [
            chunk for chunk in table.slice(num_complete_rows).to_batches() if len(chunk)
        ]
        if num_complete_rows:
            yield _Block(table.slice(0, num_complete_rows), weights)
    if pending:
        yield _Block(pa.Table.from_batches(pending), weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
