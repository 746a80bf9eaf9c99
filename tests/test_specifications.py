"""Test every deterministic query against its reference SQL on sample, messy and empty datasets."""

import pytest

from ordermart.catalog import QUERIES
from ordermart.specifications import load_specifications
from tests.support import assert_matches_sql

STATEMENTS = load_specifications()

# Run the messy dataset with broadcast joins disabled and many partitions to simulate a large dataset.
SESSIONS = {"sample_shop": "spark", "messy_shop": "spread", "empty_shop": "spark"}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("shop", SESSIONS)
def test_query_matches_reference_sql(request, side_by_side, shop, name):
    def build_comparison(shop, name):
        session = request.getfixturevalue(SESSIONS[shop])
        data_dir = request.getfixturevalue(shop)
        return lambda: assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, STATEMENTS[name]
        )

    side_by_side(request, build_comparison)
