"""Every report against the plain SQL statement of what it returns.

The SQL ranks and counts the way the rules read; the reports reduce data
before shuffling and joining.  Both must give the same rows.
"""

import pytest

from gridspark import reports
from gridspark.plans import (
    billing, energy, events, feeders, handover, ingestion, jobs, loading, presence, readings, registry, reliability, restatements, service,
    timeline)
from gridspark.streaming import jobs as streams
from tests.conftest import data_dir, fresh_tables
from tests.helpers import assert_same_as_sql, duck_views

MODULES = [
    billing, energy, events, feeders, handover, ingestion, jobs, loading, presence, readings, registry, reliability, restatements, service,
    streams, timeline]


def _cases():
    cases = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                cases[name] = getattr(module, attr)
    cases["report_dispatch"] = ingestion.STAGED_METER_COUNTS_SQL
    cases["stream_best_block_reads"] = readings.BEST_BLOCK_READS_SQL
    return cases


CASES = _cases()
CONNECTIONS = {}


def _con(scale):
    if scale not in CONNECTIONS:
        CONNECTIONS[scale] = duck_views(data_dir(scale))
    return CONNECTIONS[scale]


def test_every_report_with_sql_is_callable():
    missing = [n for n in CASES if not hasattr(reports, n)]
    assert missing == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    once = name in ("nfms_block_backfill", "resume_pending_vee_jobs")
    df = getattr(reports, name)(spark, fresh_tables(scale) if once else data_dir(scale))
    assert_same_as_sql(df, _con(scale), CASES[name])
