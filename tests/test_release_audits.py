"""Release-line audits against reference SQL that parses lines independently."""

import pytest

from edpanel import jobs
from edpanel.plans import release_audits as audits
from tests.support import assert_same_rows, data_dir, duck_rows

CASES = [
    ("parse_releases", audits.PARSE_RELEASES_SQL),
    ("refresh_rejects", audits.REFRESH_REJECTS_SQL),
    ("normalise_periods", audits.NORMALISE_PERIODS_SQL),
    ("measure_parse_audit", audits.MEASURE_PARSE_AUDIT_SQL),
    ("release_file_profile", audits.RELEASE_FILE_PROFILE_SQL),
    ("release_total_reconciliation", audits.RELEASE_TOTAL_RECONCILIATION_SQL),
    ("late_rows", audits.LATE_ROWS_SQL),
    ("late_files", audits.LATE_FILES_SQL),
    ("duplicate_release_lines", audits.DUPLICATE_RELEASE_LINES_SQL),
    ("new_organisation_codes", audits.NEW_ORGANISATION_CODES_SQL),
    ("pending_fact_keys", audits.PENDING_FACT_KEYS_SQL),
    ("ignored_revisions", audits.IGNORED_REVISIONS_SQL),
    ("organisation_renames", audits.ORGANISATION_RENAMES_SQL),
    ("fact_revision_history", audits.FACT_REVISION_HISTORY_SQL),
    ("stored_vs_release_mismatches", audits.STORED_VS_RELEASE_MISMATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder), digits=6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    got = {r.Period: r.organisations
           for r in jobs.approx_distinct_orgs_by_period(spark, data_dir(folder)).collect()}
    _, exact = duck_rows(audits.EXACT_DISTINCT_ORGS_BY_PERIOD_SQL, data_dir(folder))
    want = dict(exact)
    assert set(got) == set(want)
    for period, n in want.items():
        assert abs(got[period] - n) <= 0.05 * n, (period, got[period], n)
