import os

import pytest

from placetag import DelimitedResolver, SpanResolver, build_session
from placetag.model import ALIASES_SCHEMA, GAZETTEER_SCHEMA
from placetag.session import CHECKPOINT_SETTING, create_small_df
from tests import awkward_study
from tests.helpers import TINY_BUDGET, changed_settings
from tests.small_gazetteer import ALIASES, ENTRIES


def study_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Reduce compilation overhead, which dominates the runtime of thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a list of tuples and a schema."""
    return lambda rows, schema: create_small_df(spark, list(rows), schema)


@pytest.fixture(scope="session")
def small_tables():
    return study_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return study_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return study_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward_study.write(
        tmp_path_factory.mktemp("awkward"), awkward_study.build_tables()
    )


@pytest.fixture(scope="session")
def gazetteer(frame):
    return frame(ENTRIES, GAZETTEER_SCHEMA)


@pytest.fixture(scope="session")
def aliases(frame):
    return frame(ALIASES, ALIASES_SCHEMA)


@pytest.fixture(scope="session")
def delimited(gazetteer):
    return DelimitedResolver(gazetteer)


@pytest.fixture(scope="session")
def spans(gazetteer, aliases):
    return SpanResolver(gazetteer, aliases)


@pytest.fixture
def tiny_budget(spark):
    with changed_settings(spark, TINY_BUDGET):
        yield
