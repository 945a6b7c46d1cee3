import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Return the generated document texts, indexed by their zero-based doc_id."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def stated(corpus_dir):
    """Yield a function that runs DuckDB SQL over the generated documents and labels."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.sql(sql).to_arrow_table()
