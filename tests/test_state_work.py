"""With the cluster state store (RocksDB), a streaming query reads a key once per update."""

import pytest

from reelpulse import schemas
from reelpulse.plans.workspace import Workspace
from reelpulse.session import session_settings
from reelpulse.sources.tables import stream_parquet
from reelpulse.streaming import runner
from reelpulse.streaming.summary import start_summary
from tests.builders import as_multiset, ratings

_TRACK_STATE_ROWS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}
_DAY = "1970-01-01"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a function that resumes the summary on new ratings and returns totals and state metrics."""
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    workspace = Workspace(spark, str(tmp_path))
    totals_table = workspace.keyed_table("totals", schemas.WINDOW_TOTALS)

    def process_ratings(rows):
        ratings(spark, rows).write.mode("append").parquet(workspace.path("ratings"))
        stream = stream_parquet(spark, workspace.path("ratings"), schemas.RATINGS)
        query = start_summary(workspace.runner, stream, totals_table)
        runner.await_termination(query)
        return as_multiset(totals_table.read()), query.lastProgress.stateOperators[0]

    return process_ratings


def test_state_writes_perform_no_extra_key_lookups(deliver):
    _, state_metrics = deliver([(_DAY, movie_id, "a", 3) for movie_id in range(50)])
    # These counters start after the stored totals have been read.
    assert state_metrics.customMetrics["rocksdbPutCount"] == 50
    assert state_metrics.customMetrics["rocksdbGetCount"] == 0


def test_toggling_state_row_tracking_preserves_totals(spark, deliver):
    rows = [
        (_DAY, 1, "a", 5),
        (_DAY, 1, "a", 5),
        (_DAY, 1, None, -1),
        (_DAY, 2, "", None),
    ]
    rows += [(None, 1, "a", 3), (_DAY, None, "a", 3)]
    with session_settings(spark, _TRACK_STATE_ROWS_CONF):
        deliver(rows)
    totals, _ = deliver([*rows, (_DAY, 3, "b", 55)])
    assert totals == as_multiset(
        [(0, 1, 6, 18, 2), (0, 2, 2, None, 0), (0, 3, 1, 55, 1)]
    )
    with session_settings(spark, _TRACK_STATE_ROWS_CONF):
        resumed_totals, state_metrics = deliver([])
    assert (resumed_totals, state_metrics.numRowsTotal) == (totals, 3)
