import pyarrow.parquet as pq
import pytest

from deedmart.llm.bpe import Tokenizer
from deedmart.runtime import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple[int, str]]:
    """Return (doc_id, text) for every document in the dataset."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
