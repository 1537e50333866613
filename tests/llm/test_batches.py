import pytest

from lapseguard.llm.batches import BATCH_BYTES_CONF, small_batches


@pytest.mark.parametrize(("own", "within"), [(None, "4m"), ("32m", "32m")])
def test_small_batches_restores_session_config(spark, own, within):
    session = spark.newSession()
    if own:
        session.conf.set(BATCH_BYTES_CONF, own)
    with small_batches(session):
        assert session.conf.get(BATCH_BYTES_CONF) == within
    assert session.conf.get(BATCH_BYTES_CONF, None) == own
