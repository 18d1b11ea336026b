"""Party history jobs compared with DuckDB SQL on the regular and odd tables."""

import pytest

from reelwise.plans import drops, party
from tests.oracle import assert_same

CASES = [
    (party.run_party_current_state, party.PARTY_CURRENT_STATE_SQL),
    (party.run_party_as_of, party.PARTY_AS_OF_SQL),
    (party.run_party_validity_intervals, party.PARTY_VALIDITY_INTERVALS_SQL),
    (party.run_party_name_changes, party.PARTY_NAME_CHANGES_SQL),
    (party.run_party_exact_repeats, party.PARTY_EXACT_REPEATS_SQL),
    (party.run_party_changes_by_month, party.PARTY_CHANGES_BY_MONTH_SQL),
    (party.run_party_late_arrivals, party.PARTY_LATE_ARRIVALS_SQL),
    (party.run_party_quality_summary, party.PARTY_QUALITY_SUMMARY_SQL),
    (drops.run_party_drop_quarantine, drops.PARTY_DROP_QUARANTINE_SQL),
    (drops.run_party_redelivered_files, drops.PARTY_REDELIVERED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reconciliation_matches_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    n = assert_same(drops.run_party_drop_reconciliation(spark, tables_dir), tables_dir,
                    drops.PARTY_DROP_RECONCILIATION_SQL)
    assert n > 0
