"""Shared fixtures for the LLM corpus tests."""

import pytest

from tests.llm.support import LARGE_DATA_CONF
from tests.support import settings


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
