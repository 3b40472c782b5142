"""Shared fixtures: the Spark session and the crawl datasets for end-to-end query tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from linkrank import build_session
from linkrank.operators.skew import HOT_KEY_SETTING
from linkrank.session import temporary_settings
from tests import crawls

CRAWL_BUILDERS = {
    "tricky": crawls.tricky_tables,
    "empty": dict,
    "unlinked": partial(crawls.plain_tables, []),
    "loop": partial(crawls.plain_tables, [(2, 2)]),
    "ring": partial(
        crawls.plain_tables, [(page, page % 60 + 1) for page in range(1, 61)]
    ),
}
DEFAULT_CRAWLS = ["sf0.001", "tricky", "empty"]

# Query planning dominates the runtime on crawls this small, so run several queries concurrently.
CONCURRENT_QUERIES = 6


def pytest_addoption(parser):
    parser.addoption(
        "--crawl",
        action="append",
        help=f"test queries on this folder of TEST_DATA_DIR, or on one of {list(CRAWL_BUILDERS)}",
    )


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


def pytest_generate_tests(metafunc):
    if "crawl" in metafunc.fixturenames:
        metafunc.parametrize(
            "crawl", metafunc.config.getoption("crawl") or DEFAULT_CRAWLS
        )


def pytest_collection_modifyitems(items):
    """Run unit tests while the background queries execute, and monkeypatching tests afterwards.

    Tests that count stages run first because Spark retains only a limited number of stages.
    """

    def sort_key(item):
        fixtures = item.fixturenames
        return (
            "monkeypatch" in fixtures,
            "result" in fixtures,
            "stages_run" not in fixtures,
        )

    items.sort(key=sort_key)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        # Some tests count their stages while many other queries are running.
        "spark.ui.retainedJobs": "15000",
        "spark.ui.retainedStages": "30000",
        # These jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        # Lets all sessions share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def salting(spark):
    """Treat keys with more than three rows as hot keys."""
    with temporary_settings(spark, {HOT_KEY_SETTING: "3"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def crawl_folder(tmp_path_factory):
    crawl_paths = {
        name: crawls.write_crawl(tmp_path_factory.mktemp(name), build_tables())
        for name, build_tables in CRAWL_BUILDERS.items()
    }
    return lambda name: crawl_paths.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], name
    )


@pytest.fixture
def data_dir(crawl_folder, crawl):
    return crawl_folder(crawl)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, crawl_folder):
    """Submit the queries of all selected tests to a thread pool, each in its own Spark session."""

    def run_query(query, crawl):
        session = spark.newSession()
        if crawl == "tricky":
            session.conf.set(HOT_KEY_SETTING, crawls.TRICKY_HOT_KEY_ROWS)
        return query(session, crawl_folder(crawl)).toArrow()

    query_crawl_pairs = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["crawl"])
        for item in request.session.items
        if "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {key: pool.submit(run_query, *key) for key in query_crawl_pairs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, crawl):
    """Return the result of the test's ``query`` on its crawl as an Arrow table."""
    return running_queries[query, crawl].result()
