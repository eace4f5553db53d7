import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
