import pyarrow.parquet as pq
import pytest

from newsmill.llm.queries import load_standard_tokenizer
from tests.builders import write_parquet_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, odd_documents


class Corpus:
    """A directory's documents table, exposed as both a DataFrame and a list of dicts."""

    def __init__(self, spark, folder):
        self.tables_dir = str(folder)
        self.rows = pq.read_table(folder / "documents.parquet").to_pylist()
        self.frame = spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="session")
def corpus_of(spark, tmp_path_factory):
    def create_corpus(rows):
        tables_dir = tmp_path_factory.mktemp("corpus")
        write_parquet_table(tables_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
        return Corpus(spark, tables_dir)

    return create_corpus


@pytest.fixture(scope="session")
def sample(spark, data_root):
    return Corpus(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(corpus_of):
    return corpus_of(odd_documents())


@pytest.fixture(scope="session")
def empty(corpus_of):
    return corpus_of([])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer():
    return load_standard_tokenizer()
