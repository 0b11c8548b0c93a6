from pathlib import Path

import pytest

from roadledger.llm import jobs
from roadledger.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def byte_bpe() -> Path:
    return resolve_vocabulary_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_model() -> Path:
    return resolve_vocabulary_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
