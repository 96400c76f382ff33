"""Reduce shuffle partitions for these tests, since the corpus operators run many small stages."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    if "spark" in request.fixturenames:
        request.getfixturevalue("set_option")("spark.sql.shuffle.partitions", 3)
