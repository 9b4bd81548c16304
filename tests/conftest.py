"""Shared fixtures: one local Spark session and the folder of stored sample tables."""

from __future__ import annotations

import os

import pytest

from velotide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="velotide-tests", shuffle_partitions=8,
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample table folders ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]
