import os

import pytest

from kerf.session import shared_dir


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    """Operators cut lineage with checkpoints, which need the shared folder."""
    return shared_dir(spark)


@pytest.fixture(scope="session")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from texts; the other columns clash with names that operators use inside."""
    def make(texts):
        rows = [(i, t, "x", 0, "y", 1.5, [1]) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n string, block int, value string, rep double, ranges array<int>")

    return make
