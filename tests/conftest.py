from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from ledgerlens.session import build_session
from ledgerlens.sources.outputs import OutputTable
from tests.banks import write_edge_case_bank, write_bank


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to verify that it does not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_bank() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bank(tmp_path):
    """Return a factory that writes a bank dataset from the given rows and returns its folder."""
    counter = count()
    return lambda **tables: write_bank(tmp_path / f"bank{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_dimensions(setting):
    """Disable automatic broadcast joins to simulate large dimension tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stopping_at(monkeypatch):
    """Inject and expect a crash midway through writing the table with the given path suffix."""

    @contextmanager
    def inject_crash(path_suffix: str, after: int = 0):
        original_write = OutputTable._write
        write_counter = count()

        def write_and_crash(table, df, kind, label, replacing=()):
            if not table.path.endswith(path_suffix) or next(write_counter) < after:
                return original_write(table, df, kind, label, replacing)
            write_number = len(list(Path(table.path).glob("0*"))) + 1
            name = "-".join(filter(None, (f"{write_number:08d}", kind, label)))
            success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
            df.write.option(success_marker_option, "false").parquet(
                f"{table.path}/{name}"
            )
            for value in replacing:
                Path(table.path, name, "_replaces", value).mkdir(parents=True)
            raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(OutputTable, "_write", write_and_crash)
            yield

    return inject_crash
