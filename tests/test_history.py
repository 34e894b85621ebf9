"""Versions of a dimension over deliveries, and restated months of the fact."""

from __future__ import annotations

from loanmart.operators.history import lender_type_at_recording, with_delivery
from loanmart.operators.restatements import repair_fact
from loanmart.plans.inputs import Inputs
from tests.compare import normalize
from tests.conftest import sample_dir


def test_versions_open_close_and_return(spark):
    def delivery(*rows):
        return spark.createDataFrame(rows, "id string, kind string")

    history = with_delivery(None, delivery(("a", "x"), ("a", "x"), ("b", None)), "2026-01-01")
    history = with_delivery(history, delivery(("a", "y"), ("b", None)), "2026-02-01")
    history = with_delivery(history, delivery(("a", "x"), ("b", None)), "2026-03-01")
    once = [tuple(map(str, row)) for row in normalize(history.collect())]
    assert once == [
        ("a", "x", "2026-01-01", "2026-02-01", "False"),
        ("a", "x", "2026-03-01", "None", "True"),
        ("a", "y", "2026-02-01", "2026-03-01", "False"),
        ("b", "None", "2026-01-01", "None", "True"),
    ]
    again = with_delivery(history, delivery(("a", "x"), ("b", None)), "2026-03-01")
    assert [tuple(map(str, row)) for row in normalize(again.collect())] == once


def test_loans_get_the_type_of_their_day(spark):
    versions = [
        ("a", "Bank", "2020-01-01", "2020-06-01", False), ("a", "Private", "2020-06-01", "2020-07-01", False),
        ("a", "Unknown", "2020-09-01", None, True), ("a", "Bank", "2020-09-01", None, True), (None, "Bank", "2020-01-01", None, True),
    ]
    history = spark.createDataFrame(versions, "lender_id string, lender_type string, valid_from string, valid_to string, is_current boolean")
    history = history.withColumns({c: history[c].cast("date") for c in ("valid_from", "valid_to")})
    days = ["2019-01-01", "2020-05-31", "2020-06-01", "2020-08-01", "2021-01-01"]
    loans = [(f"m{k}", "a", day) for k, day in enumerate(days)] + [("m0", "a", days[0]), ("m9", "b", days[0]), ("m9", None, days[0])]
    mortgages = spark.createDataFrame(loans, "mortgage_id string, lender_id string, recording_date string")
    found = lender_type_at_recording(mortgages.withColumn("recording_date", mortgages.recording_date.cast("date")), history).collect()
    assert sorted((r.mortgage_id, str(r.lender_id), r.type_at_recording, r.type_now) for r in found) == [
        ("m0", "a", "Bank", "Bank"), ("m1", "a", "Bank", "Bank"), ("m2", "a", "Private", "Bank"), ("m3", "a", None, "Bank"),
        ("m4", "a", "Bank", "Bank"), ("m9", "None", None, None), ("m9", "b", None, None),
    ]


def test_only_changed_months_are_restated(spark, data_root, tmp_path):
    loans = Inputs(spark, sample_dir(data_root, "sf0.001")).loans
    path = f"{tmp_path}/fact"
    first = repair_fact(spark, loans, path).collect()
    assert len(first) == loans.select("recording_month").distinct().count()
    assert all(row.old_num_mortgages == 0 and row.new_num_mortgages > 0 for row in first)
    assert repair_fact(spark, loans, path).count() == 0
    month = first[0].recording_month
    withdrawn = repair_fact(spark, loans.where(f"recording_month <> DATE '{month}'"), path).collect()
    assert [(row.recording_month, row.new_num_mortgages) for row in withdrawn] == [(month, 0)]
