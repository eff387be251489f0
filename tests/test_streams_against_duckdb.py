"""Final tables of the stream jobs against DuckDB statements of the same rules.

The statements decode payloads with JSON type checks of their own, so they
state the decode rules independently of Spark's JSON reader.
"""

from __future__ import annotations

import pytest

from feedlane.plans import refresh, unify
from feedlane.streaming import drift, enrich, jobs, metrics
from tests.conftest import as_bag, data_dir, duck

CASES = {}
for _module in (jobs, metrics, drift, enrich, refresh, unify):
    for _name in dir(_module):
        _job = _name[:-4].lower()
        if _name.endswith("_SQL") and not _name.startswith("_") and callable(getattr(_module, _job, None)):
            CASES[_job] = (getattr(_module, _job), getattr(_module, _name))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_job_matches_statement(spark, name):
    job, sql = CASES[name]
    root = data_dir("odd")
    got = job(spark, root)
    expected = duck(root).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_every_stream_job_with_a_fixed_result_has_a_statement():
    assert len(CASES) >= 23
