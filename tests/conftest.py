import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """A table folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def fresh_tables(scale: str) -> str:
    """A copy of a table folder for jobs that send or claim rows once: they remember what they did by source folder."""
    return shutil.copytree(data_dir(scale), os.path.join(tempfile.mkdtemp(prefix="gridspark-tables-"), scale))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridspark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gridspark-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="gridspark-case-")
