"""Fault injection helpers that crash a job at its commit and publish steps."""

import json
from contextlib import contextmanager
from unittest import mock

from tillcast import workspace


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(table_folder, batch, marked=False):
    """Simulate a crash after a table under ``table_folder`` has written the rows for ``batch``.

    The crash happens just before the commit, or just after it if ``marked`` is true.
    """
    original_publish_file = workspace.publish_file

    def publish_or_crash(spark, path, content):
        is_commit_entry = path.startswith(f"{table_folder}/") and path.endswith(".json")
        should_crash = is_commit_entry and json.loads(content)["batch"] == batch
        if marked or not should_crash:
            original_publish_file(spark, path, content)
        if should_crash:
            raise SimulatedCrash(path)

    with mock.patch.object(workspace, "publish_file", publish_or_crash):
        yield


@contextmanager
def stop_before_publishing(name):
    """Simulate a crash just before a staged file or directory is published as ``name``."""
    original_publish = workspace.publish

    def publish_or_crash(spark, staging_path, path):
        if path.endswith(f"/{name}"):
            raise SimulatedCrash(path)
        original_publish(spark, staging_path, path)

    with mock.patch.object(workspace, "publish", publish_or_crash):
        yield
