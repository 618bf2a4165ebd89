"""Edge-case and empty DataFrame fixtures shared by the corpus operator tests."""

import pytest

from holdfast.session import materialize
from tests.llm.made_up import documents, odd_documents


@pytest.fixture(scope="session")
def odd(spark):
    return materialize(documents(spark, odd_documents()))


@pytest.fixture(scope="session")
def empty(spark):
    return documents(spark, [])
