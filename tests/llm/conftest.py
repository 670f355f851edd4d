import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tables(data_root):
    """Folders of small tables, one of them with nulls, repeated rows and repeated keys."""
    return [path for name in ("odd", "sf0.001") if os.path.isdir(path := os.path.join(data_root, name))]


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
