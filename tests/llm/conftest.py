"""Run all LLM tests with large-data settings: salted joins, no broadcasts, small batches."""

import pytest


@pytest.fixture(autouse=True)
def always_as_if_large(as_if_large):
    pass
