import os

import pytest
from pyspark.sql import SparkSession

from larder.session import local_session

# The tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
JVM_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = local_session(
        settings={"spark.checkpoint.dir": checkpoint_dir, **JVM_SETTINGS}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]
