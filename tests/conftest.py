import pytest

from ledgerloom.session import build_session, session_settings
from tests.chat_rows import generate_noisy_traffic
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data():
    return get_data_dir("sf0.01")


@pytest.fixture
def many_partitions(spark):
    """Simulate large-data query plans by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def noisy_chat(spark, tmp_path_factory):
    events, requests = generate_noisy_traffic()
    codes = [{"event_type": 202, "event_name": "chat"}]
    return write_tables(
        tmp_path_factory.mktemp("chat"),
        bot_events=events,
        bot_requests=requests,
        event_codes=codes,
    )
