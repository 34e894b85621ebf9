"""Lender-type classifier accuracy, forecast shape, anomaly ranking and identity resolution."""

from __future__ import annotations

import datetime as dt

import pytest
from loanmart.plans import jobs
from tests.conftest import sample_dir


def test_forecast_shape(spark, data_root):
    folder = sample_dir(data_root, "sf0.01")
    rows = jobs.monthly_volume_forecast(spark, folder).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.state_code, []).append(r)
        assert r.num_mortgages_forecast >= 0 and r.total_amount_forecast >= 0
    for state_rows in by_state.values():
        months = sorted(r.forecast_month for r in state_rows)
        assert months[0] == dt.date(2027, 1, 1) and months[-1] == dt.date(2027, 12, 1) and len(months) == 12
