"""Fit many logistic regressions on one table, aggregating and applying gradients on the executors.

MLlib sends the driver one value per feature for every evaluation of every fit. Here the rows of
each target and fold are distributed once to dedicated partitions, called *lanes* in the code. Each
pass shuffles the weights of all fits to their partitions and the gradients back to the fits, so
the driver collects only the final weights.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import functions as F

from threadmood.functions.descent import LbfgsState, dot
from threadmood.model import Target
from threadmood.operators.features import ROWS_PER_FIT_TASK, FeatureSet
from threadmood.sources import storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Checkpoint interval, which bounds the RDD lineage of a long-running fit.
_PASSES_PER_CHECKPOINT = 20

# A variance below this fraction of a feature's mean square is rounding error: treat it as constant.
_ROUNDING_TOLERANCE = 1e-11

# Maps (label column, fold column, fold) to its range of partition IDs.
FoldPartitions = Mapping[tuple[str, str, int], range]


class RegressionSpec(NamedTuple):
    """Specification of one regression. ``folds`` must contain both classes of ``target``."""

    target: Target
    folds: Sequence[int]
    penalty: float


class _FitState(NamedTuple):
    """State of an in-progress fit on centered, standardized features, with the intercept last."""

    lanes: list[int]
    n_rows: int
    penalty: float
    means: np.ndarray
    scales: np.ndarray
    descent: LbfgsState

    def weights(self) -> np.ndarray:
        """Return the next weights to evaluate, or the final ones, on the original feature scale."""
        point = self.descent.candidate
        weights = point[:-1] * self.scales
        return np.append(weights, point[-1] - dot(weights, self.means))

    def advanced(self, sums: np.ndarray) -> _FitState:
        """Return the next state, given the summed gradient at ``weights()`` with the loss last."""
        mean = sums / self.n_rows
        point = self.descent.candidate[:-1]
        gradient = (
            mean[:-2] - mean[-2] * self.means
        ) * self.scales + self.penalty * point
        objective = mean[-1] + self.penalty / 2 * dot(point, point)
        return self._replace(
            descent=self.descent.advanced(objective, np.append(gradient, mean[-2]))
        )


def _allocate_partitions(
    features: FeatureSet, regressions: Sequence[RegressionSpec], cores: int
) -> FoldPartitions:
    """Split about one partition per core among folds by size. More would only add shuffle cost."""
    target_folds = dict.fromkeys(
        (target, fold) for target, folds, _ in regressions for fold in folds
    )
    sizes = [
        sum(features.examples.class_sizes(target, [fold]))
        for target, fold in target_folds
    ]
    rows_per_partition = max(ROWS_PER_FIT_TASK, sum(sizes) / cores)
    fold_partitions = {}
    end = 0
    for (target, fold), size in zip(target_folds, sizes):
        start = end
        end = end + max(1, round(size / rows_per_partition))
        fold_partitions[target.name, target.fold, fold] = range(start, end)
    return fold_partitions


def _pack_sparse_blocks(
    lanes: FoldPartitions, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch into one sparse block per fold, appending an intercept 1 to every row."""
    for batch_index, batch in enumerate(batches, TaskContext.get().partitionId()):
        for (label_column, fold_column, fold), partition_ids in lanes.items():
            rows = batch.filter(pc.equal(batch[fold_column], fold))
            if not len(rows):
                continue
            lengths = pc.list_value_length(rows["indices"]).to_numpy()
            row_ends = np.cumsum(lengths)
            indices = np.insert(rows["indices"].flatten().to_numpy(), row_ends, size)
            values = np.insert(rows["values"].flatten().to_numpy(), row_ends, 1.0)
            non_unit_positions = np.flatnonzero(values != 1)
            block = (
                rows[label_column].to_numpy(),
                lengths + 1,
                indices,
                non_unit_positions,
                values[non_unit_positions],
            )
            yield pa.record_batch(
                {
                    "lane": [partition_ids[batch_index % len(partition_ids)]],
                    "block": [pickle.dumps(block)],
                }
            )


def _build_blocks(features: FeatureSet, lanes: FoldPartitions) -> RDD:
    """Build partitioned blocks of labels, row lengths, indices, and non-unit positions/values."""
    vector = F.unwrap_udt("features")
    columns = {name for *names, _ in lanes for name in names}
    vector_fields = (vector[field].alias(field) for field in ("indices", "values"))
    packed = features.rows.select(*columns, *vector_fields).mapInArrow(
        partial(_pack_sparse_blocks, lanes, features.n_features),
        "lane bigint, block binary",
    )
    return packed.rdd.partitionBy(sum(map(len, lanes.values()))).mapValues(pickle.loads)


def _compute_moments(
    size: int, routes: list[list[int]], lane: int, blocks: Iterator
) -> Iterator:
    """Emit this partition's per-feature sums and sums of squares for each fit that reads it."""
    sums = np.zeros((2, size + 1))
    for _, (_, _, indices, non_unit_positions, values) in blocks:
        entries = np.ones(len(indices))
        entries[non_unit_positions] = values
        np.add.at(sums[0], indices, entries)
        np.add.at(sums[1], indices, entries * entries)
    return (
        (fit_id, sums[:, :-1])
        for fit_id, partition_ids in enumerate(routes)
        if lane in partition_ids
    )


def _compute_gradients(
    inbox: Mapping[int, Mapping[int, np.ndarray]], blocks: Iterator
) -> Iterator:
    """Emit this partition's log-loss gradient, with the loss appended, for each requesting fit."""
    weights_by_fit = {
        fit_id: weights
        for requests in inbox.values()
        for fit_id, weights in requests.items()
    }
    sums = {
        fit_id: np.zeros(len(weights) + 1) for fit_id, weights in weights_by_fit.items()
    }
    for _, (labels, lengths, indices, non_unit_positions, values) in blocks:
        row_starts = np.cumsum(lengths) - lengths
        indices = indices.astype(np.intp)
        signs = 1.0 - 2 * labels
        for fit_id, weights in weights_by_fit.items():
            products = weights.take(indices)
            products[non_unit_positions] *= values
            signed_margins = signs * np.add.reduceat(products, row_starts)
            losses = np.logaddexp(0, signed_margins)
            gradients = np.repeat(signs * np.exp(signed_margins - losses), lengths)
            gradients[non_unit_positions] *= values
            np.add.at(sums[fit_id], indices, gradients)
            sums[fit_id][-1] += losses.sum()
    return iter(sums.items())


def _gradient_requests(pair: tuple[int, _FitState]) -> list:
    fit_id, fit = pair
    weights = fit.weights()
    return (
        []
        if fit.descent.done
        else [(partition_id, {fit_id: weights}) for partition_id in fit.lanes]
    )


def _step_fits(inbox: Mapping[int, np.ndarray], fits: Iterator) -> Iterator:
    for fit_id, fit in fits:
        should_step = fit_id in inbox and not fit.descent.done
        yield fit_id, fit.advanced(inbox[fit_id]) if should_step else fit


def _deliver(
    messages: RDD, merge: Callable, held: RDD, work: Callable, same_keys: bool
) -> RDD:
    """Apply ``work`` to each partition of ``held`` and the merged messages for its keys.

    A union of co-partitioned RDDs concatenates corresponding partitions in order. Unlike a join,
    this streams ``held`` without buffering it in memory.
    """
    merged = messages.reduceByKey(merge, held.getNumPartitions())
    inboxes = merged.mapPartitions(
        lambda pairs: [dict(pairs)], preservesPartitioning=True
    )
    return inboxes.union(held).mapPartitions(
        lambda items: work(next(items), items), same_keys
    )


def fit_regressions(
    features: FeatureSet,
    regressions: Sequence[RegressionSpec],
    max_iter: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Return each regression's weights, intercept last, matching MLlib's ``LogisticRegression``."""
    if (
        min(max_iter, tolerance, *(regression.penalty for regression in regressions))
        < 0
    ):
        raise ValueError("penalties, iterations and the tolerance cannot be negative")
    spark = features.rows.sparkSession
    storage.get_shared_dir(spark)
    cores = spark.sparkContext.defaultParallelism
    fold_partitions = _allocate_partitions(features, regressions, cores)
    fit_partitions = [
        [
            partition_id
            for fold in folds
            for partition_id in fold_partitions[target.name, target.fold, fold]
        ]
        for target, folds, _ in regressions
    ]
    class_sizes = [
        features.examples.class_sizes(target, folds) for target, folds, _ in regressions
    ]
    penalties = [regression.penalty for regression in regressions]

    def initialize_fit(pair: tuple[int, np.ndarray]) -> tuple[int, _FitState]:
        fit_id, (sums, sum_squares) = pair
        n_zeros, n_ones = class_sizes[fit_id]
        n_rows = n_zeros + n_ones
        scales = np.zeros(len(sums))
        squared_deviations = sum_squares - sums * (sums / n_rows)
        has_variance = squared_deviations > _ROUNDING_TOLERANCE * sum_squares
        scales[has_variance] = np.sqrt((n_rows - 1) / squared_deviations[has_variance])
        initial_weights = np.append(np.zeros(len(sums)), math.log(n_ones / n_zeros))
        optimizer = LbfgsState(initial_weights, max_iter, tolerance)
        fit = _FitState(
            fit_partitions[fit_id],
            n_rows,
            penalties[fit_id],
            sums / n_rows,
            scales,
            optimizer,
        )
        return fit_id, fit

    blocks = _build_blocks(features, fold_partitions).persist(StorageLevel.DISK_ONLY)
    moments = blocks.mapPartitionsWithIndex(
        partial(_compute_moments, features.n_features, fit_partitions)
    )
    total_moments = moments.reduceByKey(add, min(len(regressions), cores))
    fits = total_moments.map(initialize_fit, preservesPartitioning=True).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        for n_passes in count(1):
            gradients = _deliver(
                fits.flatMap(_gradient_requests),
                or_,
                blocks,
                _compute_gradients,
                same_keys=False,
            )
            previous_fits, fits = fits, _deliver(
                gradients, add, fits, _step_fits, same_keys=True
            )
            fits.persist(StorageLevel.DISK_ONLY)
            if n_passes % _PASSES_PER_CHECKPOINT == 0:
                fits.checkpoint()
            n_running = fits.filter(lambda pair: not pair[1].descent.done).count()
            # Remove this pass's shuffle files. Cleanup stops at persisted ancestor RDDs.
            fits.cleanShuffleDependencies(blocking=True)
            previous_fits.unpersist()
            if not n_running:
                weights_by_fit = fits.mapValues(_FitState.weights).collectAsMap()
                return [weights_by_fit[fit_id] for fit_id in range(len(regressions))]
    finally:
        fits.unpersist()
        blocks.unpersist()
