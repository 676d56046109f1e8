"""Checkpoint training state so that an interrupted run loses a few steps instead of whole models.

```
<folder>/settings.json              training settings and features
<folder>/rows/                      snapshot of the training table, so a resumed run reads identical values
<folder>/<loop>/000012-running.npz  all unfinished models, as of the latest checkpoint
<folder>/<loop>/000009-finished.npz models that finished in the preceding pass
```

Files are written atomically and are immutable. A run deletes its own previous ``running`` file after writing the next.
"""

from __future__ import annotations

import io
import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import workspace
from tillcast.defaults import SAVE_EVERY
from tillcast.models.settings import NetworkSettings, TreeSettings
from tillcast.models.shards import EnsembleMember

if TYPE_CHECKING:
    from tillcast.models.passes import Learner

State = dict[str, np.ndarray]

# Floating-point sums are order-dependent, so recomputed features are compared within this relative tolerance.
ROUNDING_TOLERANCE = 1e-9

_STATE_FILE = re.compile(r"(\d+)-(running|finished)\.npz")


def _is_close(one: Column, other: Column) -> Column:
    return one.eqNullSafe(other) | F.coalesce(
        F.abs(one - other) <= ROUNDING_TOLERANCE * (1 + F.abs(one)), F.lit(False)
    )


def _have_same_rows(training_df: DataFrame, stored_df: DataFrame) -> bool:
    joined_df = training_df.alias("new").join(
        stored_df.alias("old"), "customer_id", "full"
    )
    all_close = F.forall(
        F.zip_with("new.features", "old.features", _is_close), lambda is_close: is_close
    )
    # Check exact equality first: Spark uses codegen for whole-array comparisons but interprets element-wise ones.
    features_match = F.col("new.features").eqNullSafe(F.col("old.features")) | all_close
    label_and_folds_match = F.col("new.label").eqNullSafe(F.col("old.label")) & F.col(
        "new.folds"
    ).eqNullSafe(F.col("old.folds"))
    return joined_df.filter(~(label_and_folds_match & features_match)).isEmpty()


@dataclass(frozen=True)
class CheckpointSettings:
    """Checkpoint folder and interval in steps (boosting rounds or epochs).

    ``watch`` is called after each pass with the minimum step count of the unfinished models. It may raise to abort.
    """

    folder: str
    every: int = SAVE_EVERY
    watch: Callable[[int], None] | None = None

    def __post_init__(self) -> None:
        if self.every < 1:
            raise ValueError("State must be saved after at least one step")

    def claim(
        self,
        training_df: DataFrame,
        features: object,
        settings: TreeSettings | NetworkSettings,
    ) -> DataFrame:
        """Initialize the folder, or validate that its settings and input match, and return the stored training table.

        ``shard_rows`` does not affect the models and is ignored, so a run can resume on a cluster of a different size.
        """
        spark = training_df.sparkSession
        settings_path = f"{self.folder}/settings.json"
        rows_path = f"{self.folder}/rows"
        requested = json.loads(
            json.dumps({**asdict(settings), "shard_rows": None, "features": features})
        )
        if not workspace.exists(spark, settings_path):
            workspace.publish_file(spark, settings_path, json.dumps(requested).encode())
        saved = json.loads(workspace.read_file(spark, settings_path))
        if changed_keys := sorted(
            key for key in {*requested, *saved} if requested.get(key) != saved.get(key)
        ):
            raise ValueError(
                f"{self.folder} holds a training with other settings: {', '.join(changed_keys)}"
            )

        is_new = not workspace.exists(spark, rows_path)
        if is_new:
            training_df.write.parquet(
                staging_path := workspace.make_staging_path(rows_path)
            )
            workspace.publish(spark, staging_path, rows_path)
        stored_df = spark.read.schema(training_df.schema).parquet(rows_path)
        if not (is_new or _have_same_rows(training_df, stored_df)):
            raise ValueError(f"{self.folder} holds a training on other input")
        return stored_df


class CheckpointStore:
    """Read and write the checkpoints of one training loop. Like model size, their size depends on the settings."""

    def __init__(
        self, spark: SparkSession, recovery: CheckpointSettings, loop_name: str
    ):
        self._spark = spark
        self._recovery = recovery
        self._folder = f"{recovery.folder}/{loop_name}"
        matches = filter(
            None, map(_STATE_FILE.fullmatch, workspace.list_names(spark, self._folder))
        )
        files = sorted((int(match[1]), match[2], match[0]) for match in matches)
        running, finished = (
            [name for _, file_status, name in files if file_status == status]
            for status in ("running", "finished")
        )
        self._found = {
            member: state
            for name in [*running[-1:], *finished]
            for member, state in self._read(name)
        }
        self._number = files[-1][0] if files else 0
        self._saved_at: dict[EnsembleMember, int] = {}
        self._own_running: str | None = None

    def take(self, member: EnsembleMember) -> State | None:
        """Pop the model's latest state loaded from earlier runs, or return None if there is none."""
        if state := self._found.pop(member, None):
            self._saved_at[member] = len(state["points"])
        return state

    def note(self, learners: Mapping[EnsembleMember, Learner]) -> None:
        """After a pass, checkpoint newly finished models, and all running models if any has reached the interval."""
        running = {
            member: learner
            for member, learner in learners.items()
            if not learner.curve.is_over
        }
        if finished := {
            member: learner.state()
            for member, learner in learners.items()
            if member not in running
        }:
            self._write("finished", finished)
        steps = {member: learner.curve.steps for member, learner in running.items()}
        if any(
            num_steps - self._saved_at.get(member, 0) >= self._recovery.every
            for member, num_steps in steps.items()
        ):
            states = {
                **self._found,
                **{member: learner.state() for member, learner in running.items()},
            }
            previous_path, self._own_running, self._saved_at = (
                self._own_running,
                self._write("running", states),
                steps,
            )
            if previous_path:
                workspace.remove_file(self._spark, previous_path)
        if running and self._recovery.watch:
            self._recovery.watch(min(steps.values()))

    def _write(self, status: str, states: Mapping[EnsembleMember, State]) -> str:
        arrays = {
            f"{v}/{f}/{name}": array
            for (v, f), state in states.items()
            for name, array in state.items()
        }
        np.savez(buffer := io.BytesIO(), **arrays)
        self._number += 1
        path = f"{self._folder}/{self._number:06d}-{status}.npz"
        workspace.publish_file(self._spark, path, buffer.getvalue())
        return path

    def _read(self, name: str) -> list[tuple[EnsembleMember, State]]:
        states = defaultdict(dict)
        for key, array in np.load(
            io.BytesIO(workspace.read_file(self._spark, f"{self._folder}/{name}"))
        ).items():
            variant_no, fold_no, field = key.split("/")
            states[EnsembleMember(int(variant_no), int(fold_no))][field] = array
        return list(states.items())
