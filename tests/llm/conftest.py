import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_package(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def hard_documents(spark):
    """Made-up rows: null, empty and blank texts, copies, a long text, and columns named as operators name theirs."""
    long = " ".join(f"word{k % 977} and{k % 13}" for k in range(30_000))
    texts = ["The cat sat on the mat and looked at the dog.", "The cat sat on the mat and looked at the dog.", None, "",
             " \n\t ", long, long + " end", "Über den Fluß, près de là.", "12 34 !?", "one"]
    rows = [(10 + k, t, "en", None if k % 4 == 3 else f"s{k % 3}", k, "x", 1.5, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "key string, score double, size long")
