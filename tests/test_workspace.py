from types import SimpleNamespace

import pytest

from tabloom.plans.tracking.runs import latest_runs
from tabloom.session import JOB_SETTINGS, scoped_default_settings, map_concurrently
from tabloom.workspace import materialize, resolve_output_folder, get_shared_folder


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark).startswith(checkpoint_dir)
    assert resolve_output_folder(spark) != resolve_output_folder(spark)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_relative_output_folder_resolves_to_absolute_path(spark):
    assert resolve_output_folder(spark, "results/").startswith("file:/")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scoped_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with scoped_default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_job_settings_persist_for_lazy_evaluation(spark, small_dir):
    session = spark.newSession()
    latest_runs(session, small_dir)
    assert {name: session.conf.get(name, None) for name in JOB_SETTINGS} == JOB_SETTINGS


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), range(12)
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
