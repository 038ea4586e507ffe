import pytest

from spendprint.llm.personal_data.detection import Detector, train_detector
from spendprint.llm.piece_vocabulary import Vocabulary
from spendprint.llm.pieces import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def detector() -> Detector:
    return train_detector()
