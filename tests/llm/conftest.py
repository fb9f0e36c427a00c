from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(tables) -> dict[int, str]:
    """Return the sample document texts keyed by `doc_id`."""
    documents = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
