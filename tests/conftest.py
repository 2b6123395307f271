from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import SparkSession

from threshfold.session import build_session

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture
def many_bands(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would with large inputs."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture(params=["one band", "many bands"])
def any_bands(request: pytest.FixtureRequest) -> None:
    if request.param == "many bands":
        request.getfixturevalue("many_bands")


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(7)
