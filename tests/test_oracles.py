"""Each table-shaped job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_matches
from quarry.plans import digits, districts, readings, transitions


@pytest.mark.parametrize("module,name", [(districts, "district_profile"),
                                         (transitions, "policy_gradient"), (districts, "district_random_split"),
                                         (readings, "readings_merge"), (transitions, "episode_returns"),
                                         (digits, "digit_ingest")])
def test_odd_tables(spark, data_dir, module, name):
    """Nulls, repeated rows and repeated keys give the same answers as the SQL."""
    import os
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    df = getattr(module, name)(spark, root)
    assert_matches(df, getattr(module, name.upper() + "_SQL"), root)
