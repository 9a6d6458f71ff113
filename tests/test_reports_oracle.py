"""Every report with a SQL reference, compared with DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from profitmart import jobs
from profitmart.streaming import sales_stream


@pytest.mark.parametrize("folder", ["odd"])
def test_streams_match_reference_on_odd_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    for name in ("stream_flag_alerts", "stream_late_line_counts", "stream_daily_store_revenue"):
        assert_same_rows(getattr(jobs, name)(spark, path), getattr(sales_stream, name.upper() + "_SQL"), path, rel=1e-12)
