import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from crosstally.session import build_session
from crosstally.sources.files import Location, ManagedFolder
from tests.messy import generate_messy_tables
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture
def extract(tmp_path_factory) -> Callable[..., str]:
    """Write the given rows as an extract, with all other tables empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def scratch_tables(spark) -> Callable[[], int]:
    """Count the intermediate tables that have been written since the test began and still exist."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    def list_tables() -> set[Path]:
        return set(Path(urlparse(checkpoint_dir).path).glob("crosstally-*"))

    initial_tables = list_tables()
    return lambda: len(list_tables() - initial_tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def stopped(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Inject a failure just before or after a given folder is published, and expect the block to raise."""

    @contextmanager
    def fail_on_publish(folder: str, after: bool = False) -> Iterator[None]:
        original_move_to = ManagedFolder.move_to

        def failing_move_to(draft: ManagedFolder, target: Location) -> None:
            should_fail = target.path.endswith(folder)
            if after or not should_fail:
                original_move_to(draft, target)
            if should_fail:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(ManagedFolder, "move_to", failing_move_to)
            yield

    return fail_on_publish
