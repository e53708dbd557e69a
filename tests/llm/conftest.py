import random

import pytest

from tallyworks.llm.piece_model import resolve_tokenizer_path
from tallyworks.llm.queries import BYTE_PAIR_TOKENIZER, PIECE_MODEL


@pytest.fixture(params=["sample_tables", "awkward_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_pair_tokenizer():
    return resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
