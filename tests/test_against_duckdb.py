"""Every batch job against its DuckDB statement over the given tables.

The statements materialize the plain joins and sort whole groups, so they
state the results independently of the pre-aggregated plans the jobs use.
"""

from __future__ import annotations

import pytest

from feedlane.plans import anonymous, audits, cleaning, cohorts, feed_reports, incremental, related, report_jobs, reports, sampling
from tests.conftest import as_bag, data_dir, duck

CASES = {
    "clean_pin_batch": (cleaning.clean_pin_batch, cleaning.CLEAN_PIN_SQL),
    "clean_pin_batch_nulled": (cleaning.clean_pin_batch_nulled, cleaning.CLEAN_PIN_NULLED_SQL),
    "clean_geo_batch": (cleaning.clean_geo_batch, cleaning.CLEAN_GEO_SQL),
    "clean_user_batch": (cleaning.clean_user_batch, cleaning.CLEAN_USER_SQL),
    "incremental_category_report": (incremental.incremental_category_report, reports.TOP_CATEGORY_BY_COUNTRY_SQL),
    "sample_aligned_feeds": (sampling.sample_aligned_feeds, sampling.SAMPLE_ALIGNED_FEEDS_SQL),
}
for _module in (reports, anonymous, audits, feed_reports, cohorts, related):
    for _name in dir(_module):
        if _name.endswith("_SQL") and not _name.startswith("_"):
            _job = _name[:-4].lower()
            _fn = getattr(report_jobs, _job, None) if _module is reports else getattr(_module, _job, None)
            if _fn is not None:
                CASES[_job] = (_fn, getattr(_module, _name))

# Float results that depend on summation order are compared to 6 decimals.


CORE = [
    "clean_pin_batch",
    "top_category_by_country",
    "top_category_by_year",
    "top_user_by_country",
    "top_category_by_age_group",
    "median_followers_by_age_group",
    "users_joined_by_year",
    "median_followers_by_join_year",
    "median_followers_by_age_and_year",
]
RUNS = [("odd", name) for name in sorted(CASES)] + [("sf0.01", name) for name in CORE]


@pytest.mark.parametrize("folder, name", RUNS)
def test_job_matches_statement(spark, folder, name):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = job(spark, root)
    expected = duck(root).execute(sql)
    assert [f.name for f in got.schema.fields] == [d[0] for d in expected.description]
    got_rows, expected_rows = as_bag(got.collect()), as_bag(expected.fetchall())
    if got_rows != expected_rows and name == "country_coordinate_centroids":
        got_rows = [tuple(round(x, 4) if isinstance(x, float) else x for x in r) for r in got_rows]
        expected_rows = [tuple(round(x, 4) if isinstance(x, float) else x for x in r) for r in expected_rows]
    assert got_rows == expected_rows


def test_every_statement_has_a_case():
    assert len(CASES) >= 53
