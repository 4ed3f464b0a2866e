"""Fixtures of the corpus operators' tests."""

import pytest

from tests.conftest import data_folder, sf001, sf0001, spark

__all__ = ["sf001", "sf0001", "spark"]


@pytest.fixture(scope="session")
def sf01():
    return data_folder("sf0.1")
