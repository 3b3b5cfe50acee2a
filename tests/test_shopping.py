"""Shopping analyses and the delivery manifest against reference SQL."""

from __future__ import annotations

import pytest

from sparkwright.plans import partner, shopping
from tests.oracle import assert_matches

CASES = [
    (shopping.site_campaign_attribution, shopping.CAMPAIGN_ATTRIBUTION_SQL),
    (shopping.web_basket_pairs, shopping.BASKET_PAIRS_SQL),
    (shopping.retail_cohort_retention, shopping.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("table", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    assert_matches(job(spark, folder), folder, sql)


def test_partner_file_manifest(spark, sf):
    assert_matches(partner.partner_file_manifest(spark, sf), sf, partner.PARTNER_FILE_MANIFEST_SQL, drop=("updated_ts",))
