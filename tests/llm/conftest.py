import pyarrow.parquet as pq
import pytest

from tillbook.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tillbook.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def supplied_texts(medium_dir):
    """Return the texts of the medium dataset, keyed by document ID."""
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
