"""Streaming jobs over deliveries built from the fixture rows, stopped and restarted."""

from __future__ import annotations

import os

from loanmart.plans import jobs
from loanmart.plans.inputs import Inputs
from loanmart.streaming import activity_stream, staging_stream
from loanmart.streaming.sources import raw_stream_schema
from tests.fixture import MORTGAGES, SIGNERS, write_fixture


def _deliver(spark, rows, table, folder, start):
    """Write rows as one delivery file per row, named so that they sort in delivery order."""
    schema = raw_stream_schema(table)
    os.makedirs(folder, exist_ok=True)
    for n, row in enumerate(rows, start=start):
        data = [tuple(row.get(f.name) for f in schema.fields)]
        tmp = os.path.join(folder, f"_tmp{n:03d}")
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"delivery-{n:03d}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_mortgage_stream_restarts_without_loss(spark, tmp_path):
    batch_dir = write_fixture(spark, str(tmp_path / "batch"))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(spark, MORTGAGES[:6], "mortgages", landing, 0)
    staging_stream.stage_mortgage_stream(spark, landing, out, ckpt, max_files_per_trigger=2)
    _deliver(spark, MORTGAGES[6:], "mortgages", landing, 6)
    staging_stream.stage_mortgage_stream(spark, landing, out, ckpt, max_files_per_trigger=2)
    staging_stream.stage_mortgage_stream(spark, landing, out, ckpt, max_files_per_trigger=2)
    assert _rows(staging_stream.read_staged_mortgages(spark, out)) == _rows(jobs.stage_mortgages(spark, batch_dir))
    rejects = jobs.staging_rejects(spark, batch_dir).where("source_table = 'mortgages'")
    assert _rows(staging_stream.read_quarantine(spark, out)) == _rows(rejects)


def test_signers_wait_for_their_mortgage(spark, tmp_path):
    batch_dir = write_fixture(spark, str(tmp_path / "batch"))
    signers, mortgages = str(tmp_path / "signers"), str(tmp_path / "mortgages")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(spark, SIGNERS, "signers", signers, 0)
    _deliver(spark, [m for m in MORTGAGES if m["id"] != "k1"], "mortgages", mortgages, 0)
    staging_stream.stage_signer_stream(spark, signers, mortgages, out, ckpt)
    assert {r.signer_record_id for r in staging_stream.read_staged_signers(spark, out).collect()} == {"s4"}
    # k1 arrives after its signer, twice.
    _deliver(spark, [m for m in MORTGAGES if m["id"] == "k1"] * 2, "mortgages", mortgages, 100)
    staging_stream.stage_signer_stream(spark, signers, mortgages, out, ckpt)
    assert _rows(staging_stream.read_staged_signers(spark, out)) == _rows(jobs.stage_signers(spark, batch_dir))
    # Signers wait in files; nothing is held in memory per signer or mortgage.
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_repeated_signer_batch_replaces_its_output(spark, tmp_path):
    signers, mortgages = str(tmp_path / "signers"), str(tmp_path / "mortgages")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def staged():
        staging_stream.stage_signer_stream(spark, signers, mortgages, out, ckpt, 1)
        return sorted(r.signer_record_id for r in staging_stream.read_staged_signers(spark, out).collect())

    _deliver(spark, [{"id": s, "mortgage_id": m} for s, m in (("a", "m1"), ("b", "m2"), ("c", "m3"), ("d", None))], "signers", signers, 0)
    _deliver(spark, [{"id": "m1", "lender_id": "l", "recording_date": "2024-01-01"}], "mortgages", mortgages, 0)
    assert staged() == ["a"]
    _deliver(spark, [{"id": "m2", "lender_id": "l", "recording_date": "2024-01-01"}], "mortgages", mortgages, 10)
    assert staged() == ["a", "b"]
    # Without its commit the last batch counts as stopped, and runs again.
    last = max((f for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    assert staged() == ["a", "b"]
    _deliver(spark, [{"id": "m3", "lender_id": "l", "recording_date": "2024-01-01"}], "mortgages", mortgages, 20)
    assert staged() == ["a", "b", "c"]


def test_activity_log_keeps_only_what_the_fact_needs(spark, tmp_path):
    batch_dir = write_fixture(spark, str(tmp_path / "batch"))
    inputs = Inputs(spark, batch_dir)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "fact")
    _deliver(spark, MORTGAGES, "mortgages", landing, 0)
    activity_stream.monthly_activity_stream(spark, landing, inputs.lenders, inputs.addresses, root, str(tmp_path / "ckpt"))
    logged = spark.read.parquet(os.path.join(root, "log")).drop("batch_id")
    assert set(logged.columns) == {"recording_month", *activity_stream.LOGGED}


def test_streamed_fact_and_daily_counts_equal_batch(spark, tmp_path):
    batch_dir = write_fixture(spark, str(tmp_path / "batch"))
    inputs = Inputs(spark, batch_dir)
    landing = str(tmp_path / "landing")
    fact_root, fact_ckpt = str(tmp_path / "fact"), str(tmp_path / "fact-ckpt")
    daily_root, daily_ckpt = str(tmp_path / "daily"), str(tmp_path / "daily-ckpt")
    # The February loan arrives first and a back-dated January loan last.
    order = [MORTGAGES[9]] + MORTGAGES[:9] + MORTGAGES[10:]
    _deliver(spark, order[:5], "mortgages", landing, 0)
    activity_stream.monthly_activity_stream(spark, landing, inputs.lenders, inputs.addresses, fact_root, fact_ckpt, 2)
    activity_stream.daily_recordings_stream(spark, landing, daily_root, daily_ckpt, 2)
    _deliver(spark, order[5:], "mortgages", landing, 5)
    activity_stream.monthly_activity_stream(spark, landing, inputs.lenders, inputs.addresses, fact_root, fact_ckpt, 2)
    activity_stream.daily_recordings_stream(spark, landing, daily_root, daily_ckpt, 2)
    assert _rows(activity_stream.read_stream_fact(spark, fact_root)) == _rows(jobs.monthly_activity_full_build(spark, batch_dir))
    daily = {r.recording_date: (r.num_rows, r.num_mortgages) for r in activity_stream.read_daily_recordings(spark, daily_root).collect()}
    staged = jobs.stage_mortgages(spark, batch_dir).groupBy("recording_date").count().collect()
    assert daily == {r.recording_date: (r["count"], r["count"]) for r in staged}
