"""Folders of test tables used here alone."""

from __future__ import annotations

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")
