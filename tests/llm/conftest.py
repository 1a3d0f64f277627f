import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(HERE)), os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, HERE)

from samples import TEXTS

@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a column that clashes with names used inside the operators."""
    rows = [(i, text, "en" if i % 3 else None, f"src{i % 2}", "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
