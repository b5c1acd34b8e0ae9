import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    """Return the directory of the sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_documents(corpus):
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()
