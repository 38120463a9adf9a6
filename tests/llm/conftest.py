import pytest

from placetag.llm.documents import DOCUMENTS_SCHEMA, read_documents
from tests.llm.corpus import EDGE_CASE_SCHEMA, as_documents, make_edge_case_rows


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at zero."""
    return lambda texts: frame(as_documents(texts), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def odd(frame):
    return frame(make_edge_case_rows(), EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def empty(frame):
    return frame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def study_documents(spark, small_tables):
    return read_documents(spark, small_tables).collect()
