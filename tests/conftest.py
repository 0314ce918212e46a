"""Shared fixtures: one local Spark session for all tests, and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.builders import append_data_file
from tests.odd_data import odd_datasets
from ticklake.operators.slices import SLICE_ROWS_SETTING
from ticklake.session import build_session, temporary_settings
from ticklake.sources.datasets import SCHEMAS
from ticklake.sources.files import ScratchFolder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            # Thousands of tiny queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
            # Let all streaming queries share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use an unusual time zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Use small slices so that the test datasets are split like large ones.
            SLICE_ROWS_SETTING: "150",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that even a few rows span several slices."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Provide a function that returns the physical plans of all scratch writes since its last call."""
    original_write = ScratchFolder.write
    monkeypatch.setattr(
        ScratchFolder,
        "write",
        lambda folder, df, *args: df.explain() or original_write(folder, df, *args),
    )
    return lambda: capsys.readouterr().out


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in odd_datasets().items():
        append_data_file(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_data_file(directory, name, [])
    return str(directory)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
