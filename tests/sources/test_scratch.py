from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from roadledger.concurrency import run_concurrently
from roadledger.sources import files, scratch


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_use_configured_checkpoint_dir(tmp_path):
    assert scratch.new_folder(mock_session("yarn", str(tmp_path)), "stage").startswith(
        f"{tmp_path}/roadledger-stage-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(mock_session(master, None), "stage")


def test_staged_table_reports_metrics_and_can_be_discarded(spark):
    staged = scratch.stage_with_metrics(spark.range(5), total=F.sum("id"))
    assert (staged.rows, staged.totals, staged.table.count()) == (5, {"total": 10}, 5)
    staged.discard()
    assert not files.exists(spark, staged.folder)


def test_discard_rejects_non_scratch_dirs(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        scratch.discard(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_scope_cleans_up_only_dirs_created_within_it(spark):
    preexisting = scratch.stage_with_metrics(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped = run_concurrently(
            spark, [lambda: scratch.stage_with_metrics(spark.range(1))] * 2
        )
        scoped[0].discard()
    assert [
        files.exists(spark, staged.folder) for staged in (preexisting, *scoped)
    ] == [True, False, False]
