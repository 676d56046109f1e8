"""A commit log that provides exactly-once semantics for named batches.

Each entry is a small file that is published atomically. Entries are numbered consecutively, so the latest is found by
binary search and a batch is looked up by name. No directory listing is needed, regardless of the log's length. Only one
writer at a time is supported.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillcast import workspace

_BATCH_NAME = re.compile(r"[A-Za-z0-9-]+")


class CommitLog:
    """A commit log stored under ``folder``. Each entry holds its ``batch`` name and any metadata the writer added."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._known = 0

    def length(self) -> int:
        """Return the number of entries."""
        step = 1
        while not self._is_free(self._known + step - 1):
            self._known, step = self._known + step, step * 2
        self._known += bisect_left(
            range(self._known, self._known + step - 1), True, key=self._is_free
        )
        return self._known

    def entry(self, entry_number: int) -> dict:
        """Read the entry with the given zero-based number."""
        return json.loads(
            workspace.read_file(self._spark, self._entry_path(entry_number))
        )

    def number_of(self, batch: str) -> int | None:
        """Return the batch's entry number, or None if it has not been committed."""
        if not workspace.exists(self._spark, self._claim_path(batch)):
            return None
        # The claim file is written before the entry, so an interrupted commit can leave a claim that is truncated or
        # points to another batch's entry.
        claim = workspace.read_file(self._spark, self._claim_path(batch))
        is_committed = (
            claim.isdigit()
            and not self._is_free(int(claim))
            and self.entry(int(claim))["batch"] == batch
        )
        return int(claim) if is_committed else None

    def append(self, entry_number: int, batch: str, **metadata: object) -> None:
        """Commit a batch prepared when the log had ``entry_number`` entries. Fails if the log has grown since."""
        if not self._is_free(entry_number):
            raise FileExistsError(f"Another writer has committed to {self._folder}")
        workspace.write_file(
            self._spark, self._claim_path(batch), str(entry_number).encode()
        )
        workspace.publish_file(
            self._spark,
            self._entry_path(entry_number),
            json.dumps({"batch": batch, **metadata}).encode(),
        )

    def _is_free(self, entry_number: int) -> bool:
        return not workspace.exists(self._spark, self._entry_path(entry_number))

    def _entry_path(self, entry_number: int) -> str:
        return f"{self._folder}/log/{entry_number:010d}.json"

    def _claim_path(self, batch: str) -> str:
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"A batch name may hold letters, digits and hyphens only, got {batch!r}"
            )
        return f"{self._folder}/batches/{batch}"
