import tempfile

import pytest
from pyspark.sql import SparkSession

from shopstar.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="shopstar-test-")
    session = build_session(
        "local[4]",
        app_name="shopstar-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
