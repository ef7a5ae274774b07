from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from freightlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="freightlens-tests-")
    session = build_session(
        app_name="freightlens-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
