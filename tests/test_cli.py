"""Test the CLI and shared folder resolution."""

from decimal import Decimal
from unittest import mock

import pandas as pd
import pytest

from tests.jobs import JOBS
from tests.tables import EIGHT_CUSTOMERS, write_tables
from tillcast import cli, workspace
from tillcast.models.settings import NetworkSettings, TreeSettings


def test_parses_options_into_typed_job_arguments():
    options = "--threshold 250.50 --trees-max-rounds 50 --network-seeds 1 2 --save-every 5 --output-dir out".split()
    parsed = cli.build_parser().parse_args(["propensity_end_to_end", "data", *options])
    assert cli.get_job_arguments(JOBS[parsed.job], parsed) == {
        "target_month": "2011-12",
        "threshold": Decimal("250.50"),
        "trees": TreeSettings(max_rounds=50),
        "network": NetworkSettings(seeds=(1, 2)),
        "save_every": 5,
        "output_dir": "out",
    }


def test_job_runs_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_lines=EIGHT_CUSTOMERS)
    cli.main(
        [
            "seasonal_spend",
            data_dir,
            "--months",
            "2011-01",
            "2011-02",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    saved = pd.read_parquet(tmp_path / "result").set_index("customer_id")
    assert saved.loc[4].to_dict() == {"spend_2011_01": 500, "spend_2011_02": -600}
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["seasonal_spend", data_dir, "--save", data_dir])


def test_job_folders_are_unique_and_under_shared_folder():
    cluster_session = mock.Mock(**{"conf.get.return_value": "hdfs://cluster/shared/"})
    assert workspace.resolve_job_folder(cluster_session, "blend").startswith(
        "hdfs://cluster/shared/tillcast/blend-"
    )
    assert workspace.resolve_job_folder(
        cluster_session, "blend"
    ) != workspace.resolve_job_folder(cluster_session, "blend")


def test_cluster_without_shared_folder_raises():
    unset_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            mock.Mock(**unset_config, **{"sparkContext.master": "yarn"})
        )
