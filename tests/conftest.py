import pytest

from kitchenledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kitchenledger-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
