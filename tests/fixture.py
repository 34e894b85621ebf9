"""A small hand-worked set of raw tables with known staging, fact,
incremental and quality results.  All values are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from loanmart.sources.schemas import MORTGAGE_FLAGS
from loanmart.streaming.sources import raw_stream_schema

LENDERS = [
    {"id": "l1", "name": "First Bank", "lender_type": "Bank", "address": "  1 Main St "},
    {"id": "l2", "name": "Second Fund"},
    {"id": "l3", "lender_type": "Bank"},
    {"name": "No Key", "lender_type": "Bank"},
]

ADDRESSES = [
    {"id": "a1", "state": "FL", "county": "Dade", "zip_code": " 33101 ", "latitude": 25.8, "longitude": -80.2},
    {"id": "a2", "state": "TX", "zip_code": "73301-0001", "latitude": 90.0, "longitude": -180.0},
    {"id": "a3", "state": "FL", "county": "Dade", "zip_code": "1234"},
    {"id": "a4", "county": "Kings", "zip_code": "ABCDE", "latitude": 95.0, "longitude": -200.0},
    {"id": "a5", "state": "FLA", "county": "Lee", "zip_code": "33901"},
    {"state": "FL", "county": "Dade", "zip_code": "33101"},
]


def _mortgage(mid, lender, address, recorded, amount, term, construction, ids=None, names=None):
    row = {flag: "false" for flag in MORTGAGE_FLAGS}
    row.update(
        id=mid, lender_id=lender, borrower_address_id=address, recording_date=recorded, mortgage_amount=amount,
        loan_term_months=term, is_construction=construction, addresses_ids=ids, borrower_names=names, county_state="FL",
    )
    return row


MORTGAGES = [
    _mortgage("k1", "l1", "a1", "2024-01-05", "100", "360", "false", ["a1", "a1", "a2"], ["Ann", " Bo "]),
    _mortgage("k2", " l1 ", "a1", "2024-01-10", "200.5", None, "no", ["a3", None], ["", None, "Cy"]),
    _mortgage("k3", "l1", "a1", "2024-01-20", "400", "180", "0", [], []),
    _mortgage("k4", "l2", "a2", "2024-01-08", "500", "120", "yes"),
    _mortgage("k5", "l9", "a2", "2024-01-25", "801", "0", "Y", [""], ["Di"]),
    _mortgage("k6", "l1", "a3", "2024-01-06", "300", "360", "false"),
    _mortgage("k7", "l1", "a1", "2024-01-07", "0.4", "360", "false"),
    _mortgage("k8", "l1", "a1", "2024-01-07", "-5", "360", "false"),
    _mortgage("k9", "l1", "a4", "2024-01-07", "50", "360", "false"),
    _mortgage("k10", "l1", "a1", "2024-02-01", "900", "n/a", "false"),
    _mortgage("k11", "  ", "a1", "2024-01-09", "10", "360", "false"),
    _mortgage("k12", "l1", "a1", "2024-02-30", "10", "360", "false"),
    _mortgage(None, "l1", "a1", "2024-01-09", "10", "360", "false"),
]

PERSONS = [{"id": "p1", "name": "Ann"}, {"id": "p1", "name": "Ann A"}, {"name": "No Key"}]

SIGNERS = [
    {"id": "s1", "mortgage_id": "k1", "normalized_full_name": "ANN A", "signing_on_behalf_of": ["Acme LLC", " ", None, "Beta Trust"]},
    {"id": "s2", "mortgage_id": "k12", "normalized_full_name": "BO B", "signing_on_behalf_of": ["Lost LLC"]},
    {"id": "s3", "normalized_full_name": "CY C"},
    {"id": "s4", "mortgage_id": "k2", "signing_on_behalf_of": []},
    {"mortgage_id": "k1", "normalized_full_name": "DI D"},
]

TABLES = {"lenders": LENDERS, "addresses": ADDRESSES, "mortgages": MORTGAGES, "persons": PERSONS, "signers": SIGNERS}


def write_fixture(spark: SparkSession, folder: str, tables: dict | None = None) -> str:
    """Write the raw tables as Parquet files named like the provider's tables."""
    for name, rows in (tables or TABLES).items():
        schema = raw_stream_schema(name)
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
