import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows


@pytest.fixture(scope="session")
def sample_texts(medium) -> list[tuple]:
    """Return the id and text of every document in the medium sample."""
    return collect_rows(
        pq.read_table(f"{medium}/documents.parquet", columns=["doc_id", "text"])
    )
