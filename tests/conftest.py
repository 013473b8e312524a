import os
from functools import cache

import pytest

from cellartext.plans.words_sql import VARIETY_WORD_COUNTS
from cellartext.session import build_session
from tests import brute_force
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import connect_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several partitions, as at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def shared_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def data_dir(request):
    """Use the shared dataset unless marked ``with_edge_case_data`` or ``with_both_datasets``."""
    return request.getfixturevalue(getattr(request, "param", "shared_dir"))


@cache
def _run_sql(data_dir, statement):
    return connect_tables(data_dir).execute(statement).df()


@pytest.fixture
def sql(data_dir):
    """Provide a function that runs DuckDB SQL on the input tables, returning a pandas DataFrame."""
    return lambda statement: _run_sql(data_dir, statement).copy()


@pytest.fixture
def variety_vectors(sql):
    return brute_force.tf_idf(sql(VARIETY_WORD_COUNTS))


@pytest.fixture
def stem_counts(sql):
    counts = sql(VARIETY_WORD_COUNTS)
    stemmed = counts.assign(stem=counts["word"].map(brute_force.porter2))
    return stemmed.groupby(["document", "stem"], as_index=False)["n"].sum()
