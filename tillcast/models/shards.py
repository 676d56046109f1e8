"""Partition training rows into shards of small customer groups and run aggregation passes over them."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import chain, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.folds import stratified_folds
from tillcast.operators.lookups import union_with_tag
from tillcast.operators.preprocess import assemble_vector, require_columns
from tillcast.session import distribute_package
from tillcast.workspace import ensure_checkpoint_folder, materialize

# Approximate number of partial sums that each task combines in the tree reduction.
FAN_IN = 64
CHECKPOINT_EVERY = 8

# A prime stride, so that the folds of consecutive variants start at different reduce partitions.
_VARIANT_STRIDE = 1009

# Task input is sent to the Python worker over TCP, where a small message stalls for 40 ms on a delayed ACK.
# That is longer than processing it takes, so each shard is padded to at least this size.
_MIN_SHARD_BYTES = 1 << 18


class EnsembleMember(NamedTuple):
    """Key for one model in an ensemble: its variant (feature subset or seed) and validation fold."""

    variant_no: int
    fold_no: int


class CustomerGroup(NamedTuple):
    """A block of customer rows. ``folds`` has one column per seed; ``carried`` holds per-model state between passes."""

    dataset: int
    customers: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    inputs: np.ndarray
    carried: Mapping[EnsembleMember, np.ndarray]
    padding: bytes = b""


Encoder = Callable[[np.ndarray], np.ndarray]
Step = Callable[[CustomerGroup, EnsembleMember, Any], tuple | None]

# Partial sums in the tree reduction are keyed by (model, pass number, destination branch).
_ReduceKey = tuple[EnsembleMember, int, int]
_PartialSum = tuple[_ReduceKey, tuple]


def build_training_table(
    train_df: DataFrame, features: Sequence[str], num_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Build a checkpointed table of ``dataset, customer_id, label, features, folds``, with one fold number per seed."""
    require_columns(train_df, features)
    vectors_df = train_df.select(
        "customer_id", "label", assemble_vector(features).alias("features")
    )
    return build_joint_training_table([vectors_df], num_folds, seeds)


def build_joint_training_table(
    datasets: Sequence[DataFrame], num_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Union ``customer_id, label, features`` datasets into one :func:`build_training_table` table, with per-dataset folds."""
    join_keys = ["dataset", "customer_id"]
    vectors_df = materialize(union_with_tag(dict(enumerate(datasets)), "dataset"))
    fold_by_seed = F.array(
        *[F.max(F.when(F.col("seed") == seed, F.col("fold_no"))) for seed in seeds]
    )
    folds_df = (
        stratified_folds(vectors_df, num_folds, seeds, ["dataset"])
        .groupBy(*join_keys)
        .agg(fold_by_seed.alias("folds"))
    )
    return materialize(vectors_df.join(folds_df, join_keys))


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix. Nulls become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_elementwise(left: tuple, right: tuple | None) -> tuple:
    return (
        tuple(a + b for a, b in zip(left, right)) if left and right else right or left
    )


def _reduce_partial_sums(
    fan_in: int, sums: Iterable[_PartialSum]
) -> Iterator[_PartialSum]:
    """Reduce partial sums by key and re-key each total to its parent branch."""
    _exclude_imports_from_gc()
    totals = {}
    for key, partial_sum in sums:
        totals[key] = _add_elementwise(totals.get(key, ()), partial_sum)
    return (
        ((member, pass_no, branch // fan_in), total)
        for (member, pass_no, branch), total in totals.items()
    )


@cache
def _get_reduce_partitioner(tasks: int) -> Callable[[_ReduceKey], int]:
    """Return a partition function that distributes each branch's models over ``tasks`` partitions.

    Cached because Spark treats two partitioners as equal only if they use the same function object.
    """

    def get_partition(key: _ReduceKey) -> int:
        (variant_no, fold_no), _, branch = key
        return branch * tasks + (variant_no * _VARIANT_STRIDE + fold_no) % tasks

    return get_partition


@cache
def _exclude_imports_from_gc() -> None:
    """Freeze existing objects: workers run GC after every task, and scanning imports takes longer than a short pass."""
    gc.freeze()


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group. The input must be sorted by ``group``."""
    chunks = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *np.unique(batch["group"], return_index=True, return_counts=True)[1:]
        )
    )
    return (
        pa.concat_batches(list(group_chunks))
        for _, group_chunks in groupby(chunks, lambda chunk: chunk["group"][0].as_py())
    )


def _encode_groups(
    encoders: Sequence[Encoder],
    width: int,
    seeds: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_bytes = 0
    for batch, next_batch in pairwise(chain(_rebatch_by_group(batches), [None])):
        dataset = batch["dataset"][0].as_py()
        folds = as_matrix(batch["folds"], seeds)
        inputs = encoders[dataset](as_matrix(batch["features"], width))
        shard_bytes += inputs.nbytes
        padding = bytes(
            max(0, _MIN_SHARD_BYTES - shard_bytes) if next_batch is None else 0
        )
        group = CustomerGroup(
            dataset,
            batch["customer_id"].to_numpy(),
            batch["label"].to_numpy(),
            folds,
            inputs,
            {},
            padding,
        )
        yield pa.record_batch({"group": [pickle.dumps(group)]})


class ShardedRows:
    """Cached :func:`build_training_table` output, hashed by customer into groups of up to about ``group_rows`` rows.

    Each task processes one shard: a partition of whole groups with up to about ``shard_rows`` rows. Groups are stored
    as an RDD of NumPy blocks because training makes hundreds of imperative passes over whole blocks. Their content and
    order are independent of the sharding and the cluster, so a lost group is recomputed deterministically. If grouping
    does not affect the result, up to ``max_merged_groups`` groups of a shard can be merged, limited by ``shard_rows``.

    Every task sends the driver a report of about 2 KB, which adds up over thousands of passes. ``one_per_core``
    therefore caps the shard count at the number of cores and lets the shards grow instead. Tasks read their groups
    sequentially, so this does not increase task memory.
    """

    def __init__(
        self,
        training_df: DataFrame,
        encoders: Sequence[Encoder],
        width: int,
        seeds: int,
        group_rows: int,
        shard_rows: int,
        max_merged_groups: int = 1,
        one_per_core: bool = False,
    ):
        distribute_package(training_df.sparkSession)
        ensure_checkpoint_folder(training_df.sparkSession)
        self._context = training_df.sparkSession.sparkContext
        row_counts = dict(training_df.groupBy("dataset").count().collect())
        self.groups = max(
            2, math.ceil(max(row_counts.values(), default=0) / group_rows)
        )

        # A pass waits for its slowest task, so give every core the same number of shards.
        num_cores = self._context.defaultParallelism
        target_shards = (
            num_cores
            if one_per_core
            else num_cores
            * math.ceil(sum(row_counts.values()) / (num_cores * shard_rows))
        )
        num_shards = max(
            1, min(math.ceil(sum(row_counts.values()) / group_rows), target_shards)
        )
        max_merged_groups = max(1, min(max_merged_groups, shard_rows // group_rows))

        # Assign consecutive groups to each shard, so it spans few datasets and emits partial sums for few models.
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(self.groups))
        group_id = F.col("dataset") * self.groups + bucket
        shard_id = F.floor(group_id * num_shards / (self.groups * len(encoders))).cast(
            "int"
        )
        partitioned_df = training_df.withColumn(
            "group", (group_id - bucket % max_merged_groups).cast("int")
        ).repartitionById(num_shards, shard_id)
        sorted_df = partitioned_df.sortWithinPartitions("group", "customer_id")
        serialized_df = sorted_df.mapInArrow(
            partial(_encode_groups, encoders, width, seeds), "group binary"
        )
        self._groups = serialized_df.rdd.map(lambda row: pickle.loads(row.group))

        # Add an empty group for each empty dataset, so that its models still receive totals.
        empty_ints = np.zeros(0, np.int64)
        empty_folds = np.zeros((0, seeds))
        empty_inputs = np.zeros((0, width))
        empty_datasets = {
            dataset: encode(empty_inputs)
            for dataset, encode in enumerate(encoders)
            if dataset not in row_counts
        }
        if empty_groups := [
            CustomerGroup(dataset, empty_ints, empty_ints, empty_folds, inputs, {})
            for dataset, inputs in empty_datasets.items()
        ]:
            self._groups = self._groups.union(
                self._context.parallelize(empty_groups, 1)
            )
        self._cached = [self._groups.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._shards = num_shards + bool(empty_groups)
        self._updates = 0
        self._pass_no, self._shuffled = 0, []

    def __enter__(self) -> ShardedRows:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget(keep=0)
        self._release(keep=0)

    @property
    def can_recall(self) -> bool:
        """Whether partial sums are shuffled, so that later passes can reread them from the shuffle files."""
        return self._shards > 1

    def sum_over_groups(
        self,
        step: Step,
        step_args: Mapping[EnsembleMember, Any],
        use_broadcast: bool = False,
        finalize: Callable[..., tuple] = lambda _, totals: totals,
        lookback_passes: Mapping[EnsembleMember, int] | None = None,
    ) -> dict[EnsembleMember, tuple]:
        """Run ``step`` for every group and model in one Spark job, and apply ``finalize`` to each model's totals.

        Results are reduced and finalized on the executors, so the driver collects one result per model regardless of
        the shard count. Steps that return None are ignored. Set ``use_broadcast`` to broadcast large ``step_args``.
        These hold model weights, whose size depends on the settings rather than the data.

        With ``lookback_passes``, which requires :attr:`can_recall`, shuffle files are retained for later passes.
        ``finalize`` then also receives the first total from each of that many earlier passes of its model, oldest first.
        """
        fan_in = FAN_IN
        num_branches = self._shards
        pass_no = self._pass_no
        lookbacks = lookback_passes or dict.fromkeys(step_args, 0)
        task_args = self._context.broadcast(step_args) if use_broadcast else step_args

        def aggregate_shard(
            shard_id: int, groups: Iterable[CustomerGroup]
        ) -> Iterator[_PartialSum]:
            _exclude_imports_from_gc()
            totals = {}
            for group in groups:
                for member, step_arg in (
                    task_args.value if use_broadcast else task_args
                ).items():
                    totals[member] = _add_elementwise(
                        totals.get(member, ()), step(group, member, step_arg)
                    )
            return (
                ((member, pass_no, shard_id // fan_in), total)
                for member, total in totals.items()
                if total
            )

        def filter_to_lookback(sums: Iterable[_PartialSum]) -> Iterator[_PartialSum]:
            for (member, source_pass, branch), partial_sum in sums:
                if pass_no - source_pass <= lookbacks.get(member, 0):
                    yield (member, source_pass, branch), (
                        partial_sum if source_pass == pass_no else partial_sum[:1]
                    )

        def finalize_partition(
            sums: Iterable[_PartialSum],
        ) -> Iterator[tuple[EnsembleMember, tuple]]:
            totals = dict(sums)
            for (member, source_pass, _), total in totals.items():
                if source_pass == pass_no:
                    prior_totals = [
                        totals[member, prior_pass, 0][0]
                        for prior_pass in range(pass_no - lookbacks[member], pass_no)
                    ]
                    yield member, finalize(member, total, *prior_totals)

        try:
            sums = self._groups.mapPartitionsWithIndex(aggregate_shard)
            while num_branches > 1:
                inputs_per_branch = min(num_branches, fan_in)
                tasks = (
                    min(len(step_args), inputs_per_branch)
                    if use_broadcast
                    else math.ceil(len(step_args) * inputs_per_branch / fan_in)
                )
                num_branches = math.ceil(num_branches / fan_in)
                partitioned_rdd = sums.partitionBy(
                    num_branches * tasks, _get_reduce_partitioner(tasks)
                )
                if lookback_passes and num_branches == 1:
                    partitioned_rdd = self._with_earlier(
                        partitioned_rdd, tasks, max(lookback_passes.values())
                    ).mapPartitions(filter_to_lookback)
                sums = partitioned_rdd.mapPartitions(
                    partial(_reduce_partial_sums, fan_in)
                )
            results_rdd = sums.mapPartitions(finalize_partition)
            results = dict(results_rdd.collect())
            # Clean up eagerly, or shuffle files from hundreds of passes accumulate until the driver next runs GC.
            if not lookback_passes:
                results_rdd.cleanShuffleDependencies()
            return results
        finally:
            self._release(keep=1)
            if use_broadcast:
                task_args.destroy()

    def carry(
        self, update: Callable[[CustomerGroup], Mapping[EnsembleMember, np.ndarray]]
    ) -> None:
        """Replace each group's ``carried`` state in the next pass, checkpointing periodically to truncate lineage."""
        self._updates += 1
        self._groups = self._groups.map(
            lambda group: group._replace(carried=update(group))
        )
        self._cached.append(self._groups.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._updates % CHECKPOINT_EVERY == 0:
            self.cut_lineage()

    def cut_lineage(self) -> None:
        """Checkpoint the groups in the next pass, so later tasks omit the upstream query plan and its metrics."""
        self._groups.checkpoint()

    def _with_earlier(self, partitioned_rdd: RDD, tasks: int, num_passes: int) -> RDD:
        """Union this pass's sums with those of the last ``num_passes`` passes. Co-partitioning avoids a shuffle."""
        self._forget(keep=num_passes)
        self._shuffled = [
            *[
                sums.partitionBy(tasks, _get_reduce_partitioner(tasks))
                for sums in self._shuffled
            ],
            partitioned_rdd,
        ]
        self._pass_no += 1
        return reduce(RDD.union, self._shuffled).partitionBy(
            tasks, _get_reduce_partitioner(tasks)
        )

    def _forget(self, keep: int) -> None:
        while len(self._shuffled) > keep:
            self._shuffled.pop(0).cleanShuffleDependencies()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
