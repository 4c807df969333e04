"""Guards: the shared checkpoint folder, and text that only looks typed."""

from types import SimpleNamespace

import pytest

from waypoint.functions.parsing import parse_decimal, parse_instant
from waypoint.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


def test_cluster_session_needs_a_shared_checkpoint_folder():
    # A stand-in for a session on a cluster master that names no checkpoint folder.
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="spark://cluster:7077", getCheckpointDir=lambda: None),
        conf=_Conf(),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_local_session_keeps_its_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root


def test_text_ending_in_a_line_feed_is_not_typed(spark):
    rows = spark.createDataFrame([("41.85\n", "2026-01-02T03:04:05Z\n"), ("41.85", "2026-01-02T03:04:05Z")], "n string, t string")
    typed = rows.select(parse_decimal("n").alias("n"), parse_instant("t").isNull().alias("no_time")).collect()
    assert [tuple(r) for r in typed] == [(None, True), (41.85, False)]
