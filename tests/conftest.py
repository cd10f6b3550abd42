from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from custweave.plans.layout import OutputFolders
from custweave.settings import session_settings
from tests import odd_rows
from tests.compare import get_table_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(odd_rows.LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def tables() -> str:
    return get_table_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_rows.SCHEMAS}
    )


@pytest.fixture
def folders(tmp_path) -> OutputFolders:
    return OutputFolders(str(tmp_path / "dest"))


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)
