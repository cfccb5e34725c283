"""Tests for the storage location and lifetime of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from dialtally import workspace
from dialtally.concurrency import run_concurrently
from dialtally.plans.reports import top_performers
from dialtally.quality.gate import enforce_rules
from dialtally.quality.suites import full_suite
from dialtally.schemas import ACTIVITY, PROFILE
from dialtally.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.small_team import TEAM_TABLES
from tests.support import create_input_df


def test_scratch_tables_remain_in_shared_folder_until_scope_exits(spark):
    shared_path = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(shared_path.glob("scratch-*"))
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert len(set(shared_path.glob("scratch-*")) - existing_paths) == 2
    assert set(shared_path.glob("scratch-*")) == existing_paths

    unscoped_df = materialize(spark.range(4))
    with scratch_scope():
        pass
    assert unscoped_df.count() == 4


def test_quality_checks_and_top_performers_do_not_require_shared_folder(
    spark, monkeypatch
):
    monkeypatch.delattr(workspace, "shared_folder")
    tables = {
        dataset: create_input_df(spark, dataset, rows)
        for dataset, rows in TEAM_TABLES.items()
    }
    assert enforce_rules(tables, full_suite()).count() == 17
    assert top_performers(tables[ACTIVITY], tables[PROFILE]).count() == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_does_not_fall_back_to_local_path_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
