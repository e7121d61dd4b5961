import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from tokenizers import Tokenizer

from calltide.llm.queries import tokenizer_path
from calltide.session import temporary_settings
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents

# Disable timing checks: property tests verify correctness and may compete with the JVM for CPU.
hypothesis_settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
hypothesis_settings.load_profile("untimed")


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    docs = spark.createDataFrame(edge_case_documents(), DOCUMENT_SCHEMA).coalesce(3)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus_dir):
    return spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles are partitioned like large ones."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
