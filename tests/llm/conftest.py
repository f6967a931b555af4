import pytest

from tests.llm.corpus import collect_sorted_by_id
from wardwatch.llm.documents import read_documents
from wardwatch.operators import lookup


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the texts of the smallest sample corpus, ordered by ``doc_id`` (sequential from 0)."""
    return [row.text for row in collect_sorted_by_id(read_documents(spark, sample_dir))]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test with the default join settings, then again with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 10)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
