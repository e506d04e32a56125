import duckdb
import pytest

from ledgerloom.session import session_settings
from tests.support import get_data_dir


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions: each may start a Python worker, which takes longer than processing these inputs."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus():
    return get_data_dir("sf0.001")


@pytest.fixture
def stated(corpus):
    """Yield a function that runs a DuckDB reference query over the corpus's documents and embeddings."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
        )
    yield lambda sql: connection.sql(sql).to_arrow_table()
    connection.close()
