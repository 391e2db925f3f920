import os

import pytest


@pytest.fixture(scope="session")
def rows() -> list:
    from corpus_rows import documents

    return documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    from corpus_rows import frame

    return frame(spark, rows).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
