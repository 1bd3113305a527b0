import pytest

from vitals.llm.tables import prepare


@pytest.fixture(autouse=True, scope="session")
def prepared(spark):
    prepare(spark)
