"""Declared columns of the five raw provider tables, and of the record of payoffs.

Each raw column is listed with its kind: plain text, or one of the kinds the
staging jobs parse (date, whole number, flag, list of text, coordinate).  A
source may deliver the parsed kinds as text or already typed.
"""

from __future__ import annotations

TEXT, DATE, NUMBER, FLAG, TEXT_LIST, COORDINATE = "text", "date", "number", "flag", "text_list", "coordinate"

# Mortgage flags as delivered, and the staged name of each.
MORTGAGE_FLAGS = {
    "is_amendment": "is_amendment",
    "is_blanket": "is_blanket_loan",
    "is_condo": "is_condo_loan",
    "is_construction": "is_construction_loan",
    "is_correction": "is_correction",
    "is_home_equity_line_of_credit": "is_heloc",
    "is_interest_only": "is_interest_only",
    "is_leasehold": "is_leasehold",
    "is_open_end": "is_open_end",
    "is_owner_occupied": "is_owner_occupied",
    "is_prepayment_penalty": "has_prepayment_penalty",
    "is_reverse_mortgage": "is_reverse_mortgage",
    "is_second_mortgage": "is_second_mortgage",
    "is_subordinate": "is_subordinate",
    "is_variable_rate": "is_variable_rate",
}

RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "mortgages": [
        ("id", TEXT), ("document_id", TEXT), ("county_document_id", TEXT), ("lender_id", TEXT),
        ("lender_address_id", TEXT), ("lender_alias_id", TEXT), ("borrower_address_id", TEXT),
        ("satisfaction_id", TEXT), ("lender_name", TEXT),
        ("issuance_date", DATE), ("recording_date", DATE), ("maturity_date", DATE),
        ("mortgage_amount", NUMBER), ("loan_term_months", NUMBER),
        ("county_id", TEXT), ("county_name", TEXT), ("county_state", TEXT), ("region_id", TEXT),
        *[(flag, FLAG) for flag in MORTGAGE_FLAGS],
        ("addresses", TEXT_LIST), ("addresses_ids", TEXT_LIST), ("borrower_names", TEXT_LIST),
    ],
    "addresses": [
        ("id", TEXT), ("region_id", TEXT), ("address_full", TEXT), ("address_short", TEXT),
        ("street_number", TEXT), ("street_name_pre_directional", TEXT), ("street_name", TEXT),
        ("street_name_post_type", TEXT), ("street_name_post_directional", TEXT), ("unit", TEXT),
        ("city", TEXT), ("county", TEXT), ("state", TEXT), ("zip_code", TEXT),
        ("latitude", COORDINATE), ("longitude", COORDINATE),
    ],
    "lenders": [
        ("id", TEXT), ("name", TEXT), ("lender_type", TEXT), ("address", TEXT),
        ("domain_name", TEXT), ("description", TEXT),
    ],
    "signers": [
        ("id", TEXT), ("deed_id", TEXT), ("mortgage_id", TEXT), ("satisfaction_id", TEXT),
        ("name", TEXT), ("normalized_first_name", TEXT), ("normalized_middle_name", TEXT),
        ("normalized_last_name", TEXT), ("normalized_full_name", TEXT), ("original_cleaned_name", TEXT),
        ("title", TEXT), ("notary_id", TEXT), ("notary_name", TEXT), ("notary_state", TEXT),
        ("signing_on_behalf_of", TEXT_LIST),
    ],
    "persons": [
        ("id", TEXT), ("best_person_alias_id", TEXT), ("name", TEXT), ("normalized_first_name", TEXT),
        ("normalized_middle_name", TEXT), ("normalized_last_name", TEXT), ("company_name", TEXT),
        ("company_role", TEXT), ("company_type", TEXT), ("company_address", TEXT),
        ("company_domain_name", TEXT), ("company_industry", TEXT), ("description_at_company", TEXT),
        ("region_id", TEXT),
    ],
}

SOURCE_TABLES = tuple(RAW_COLUMNS)

# Recorded payoffs, which the daily job does not stage.
RAW_COLUMNS["satisfactions"] = [("id", TEXT), ("document_id", TEXT), ("recording_date", DATE), ("delivered_on", DATE)]
