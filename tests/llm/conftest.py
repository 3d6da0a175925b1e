"""Fixtures for the corpus tests."""

import pytest

from tests.llm.support import LARGE_SCALE_CONF
from tests.support import session_settings


@pytest.fixture(params=["small", "as if large"])
def any_scale(request, spark):
    """Run a test with both the small-corpus and the large-corpus execution plans."""
    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "as if large" else {}
    ):
        yield
