import pytest

from panelcast.session import build_session
from tests import small_tables
from tests.support import Tables, data_folder

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"table sets for the job tests: '{BUILT}', or a folder in TEST_DATA_DIR (default: {BUILT} and sf0.001)",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("tables", None) or [BUILT, "sf0.001"]
        metafunc.parametrize("tables", table_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Generate small test tables that cover edge cases."""
    folder = tmp_path_factory.mktemp("tables")
    small_tables.write_all(folder)
    return Tables(spark, str(folder))


@pytest.fixture(scope="session")
def tables(request, spark):
    if request.param == BUILT:
        return request.getfixturevalue("built")
    return Tables(spark, data_folder(request.param))
