"""Compare the corpus jobs that can be expressed in SQL against their reference queries."""

import pytest

from changequay.llm import queries, sql
from tests.helpers import assert_matches_sql

STATEMENTS = {
    queries.group_near_duplicates: sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.cut_repeated_passages: sql.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql_on_sample_documents(spark, medium_tables, job):
    assert_matches_sql(job(spark, medium_tables), medium_tables, STATEMENTS[job])
