from __future__ import annotations

import pytest

from tests.llm import corpus
from wattshed.llm.bpe import Vocabulary
from wattshed.llm.plans import RANK_FILE
from wattshed.llm.words import get_tokenizer_path


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write(tmp_path_factory.mktemp("odd corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write(tmp_path_factory.mktemp("empty corpus"), n_rows=0)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(RANK_FILE))
