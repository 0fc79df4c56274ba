import pytest

from tests.llm.corpora import make_edge_case_texts
from tradeloom.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tradeloom.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return make_edge_case_texts()
