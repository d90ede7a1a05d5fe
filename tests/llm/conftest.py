import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd"), make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request: pytest.FixtureRequest, configure) -> str:
    """Provide sample tables with default settings, or edge cases with small Arrow batches and cluster-like plans."""
    if request.param == "odd":
        request.getfixturevalue("cluster_like")
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    return request.getfixturevalue(f"{request.param}_dir")
