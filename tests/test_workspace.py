"""Intermediate results are written to the cluster's shared folder, and helpers restore session state."""

from types import SimpleNamespace

import pytest

from tests.builders import list_data_files
from ticklake.session import run_concurrently, temporary_settings
from ticklake.sources.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)


def test_intermediate_results_use_configured_shared_folder(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        SHARED_FOLDER_SETTING: str(tmp_path),
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    assert materialize(session.range(5)).count() == 5
    assert list_data_files(tmp_path) and resolve_output_folder(
        session, None, "job"
    ).startswith(str(tmp_path))


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_settings_are_restored_and_cache_is_released_on_error(spark):
    df = spark.range(3)
    settings = {"spark.sql.shuffle.partitions": "3", "spark.ticklake.example": "on"}
    original_values = [spark.conf.get(name, None) for name in settings]
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, settings), cached(
        df
    ):
        raise ZeroDivisionError
    assert [
        spark.conf.get(name, None) for name in settings
    ] == original_values and not df.is_cached


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(4).count())]
        )
    assert counts == [4]
