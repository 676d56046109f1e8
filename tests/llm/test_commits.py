"""Test the batch commit log used for token totals."""

from unittest import mock

import pytest

from tillcast import workspace
from tillcast.llm.commits import CommitLog


def test_log_bounds_existence_checks_and_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for batch_number in range(37):
        assert CommitLog(spark, str(tmp_path)).length() == log.length() == batch_number
        log.append(batch_number, f"load-{batch_number}")
    with mock.patch.object(workspace, "exists", wraps=workspace.exists) as exists_spy:
        assert (
            CommitLog(spark, str(tmp_path)).length() == 37
            and log.number_of("load-20") == 20
        )
    assert exists_spy.call_count <= 14 and log.number_of("unknown") is None
    with pytest.raises(FileExistsError):
        log.append(36, "late")
