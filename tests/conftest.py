import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from edpanel.session import build_session

    s = build_session("local[4]", app_name="edpanel-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edpanel-tests-"))
    yield s
    s.stop()
