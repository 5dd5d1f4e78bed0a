import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    """Return a function that loads a sample corpus table by name as a list of dicts."""
    return lambda name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
