"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from helpers import sf_dir


@pytest.fixture(scope="session")
def spark():
    from learnkit.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]", shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "ck")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")
