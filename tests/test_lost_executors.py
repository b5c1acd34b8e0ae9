"""Check that results are unchanged when shuffle output is repeatedly lost, simulating executor loss."""

import pytest

from patronlens.plans import (
    exploration,
    exploration_sql,
    segmentation,
    segmentation_sql,
    value,
    value_sql,
)
from tests.support import assert_same_rows, collect_rows

REFERENCE_SQL = {
    segmentation.rfm_segmentation: segmentation_sql.INVOICE_SEGMENTS,
    segmentation.country_rfm_segmentation: segmentation_sql.COUNTRY_SEGMENTS,
    exploration.invoice_totals: exploration_sql.RANKED_INVOICES,
    value.historical_cltv: value_sql.HISTORICAL_VALUES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_ranks_and_counts_are_stable_under_stage_recomputation(forgetful, sample, job):
    assert_same_rows(
        collect_rows(job(forgetful, sample.folder)), sample.sql(REFERENCE_SQL[job])
    )
