import pytest

from ebbline.operators import joins
from ebbline.session import overridden


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test below and above the broadcast size threshold, covering both broadcast and shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(
            joins, "_size_in_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1
        )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
