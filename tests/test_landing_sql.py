"""Landing jobs against their reference SQL."""

import pytest

from compare import assert_same
from waypoint.plans import ingestion, ingestion_sql

CASES = [
    ("landing_line_rejects", ingestion.landing_line_rejects, ingestion_sql.LINE_REJECTS_SQL),
    ("schema_drift_discovery", ingestion.schema_drift_discovery, ingestion_sql.FIELD_DISCOVERY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_jobs(spark, which, name, job, sql):
    from conftest import data_dir

    folder = str(data_dir() / which)
    assert_same(job(spark, folder), folder, sql)
