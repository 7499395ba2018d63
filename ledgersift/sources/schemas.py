"""Declared schemas of the source tables. Child records are nested as arrays in the parent row."""

from __future__ import annotations

from pyspark.sql.types import StructType

_PARTIES_TYPE = """array<struct<party_role: string, reference: string, flag_mask: int, deleted: boolean,
    subtypes: string>>"""
_TERMS_TYPE = "struct<amount: decimal(18,2), currency: string, dated: string>"

SCHEMAS = {
    # The sanctions feed: one row per listed person or company.
    "feed_entity": """
        entity_id bigint, full_name string, status string, gender string, deceased boolean,
        deleted boolean, updated_utc timestamp_ntz,
        aliases array<struct<alias_name: string, subtype: string, updated: string,
            property_bits: int, strength_bits: int>>,
        addresses array<struct<seq: bigint, deleted: boolean, address: string, city: string,
            country: string>>,
        identifiers array<struct<seq: bigint, deleted: boolean, id_type: string,
            id_number: string>>,
        dates array<struct<seq: bigint, deleted: boolean, date_type: string, year_text: string,
            month_text: string, day_text: string>>,
        categories array<struct<level_2: string, level_3: string, deleted: boolean>>,
        list_refs array<string>""",
    # Watchlist entries in the live stores GLOBAL and BRANCH, and in the staging store INCOMING.
    "list_entry": """
        entry_id bigint, store string, group_no int, entry_name string, native_name string,
        entity_id bigint, updated string, deleted string, address string, city string,
        country string, id_type string, id_number string, dob string, remark string,
        created_by string, created_text string""",
    # Staged customers of the acquired bank. Rows with the same source_key are duplicates.
    "customer_buffer": f"""
        source_key string, time_key string, customer_no string, full_name string,
        native_name string, alias_name string, country string, nationality string,
        open_date string, products string, purposes string, record_status string, segment string,
        customer_type string,
        risks array<struct<risk_level: string, risk_score: decimal(18,0), review_date: string,
            flag_mask: int, sar_filed: boolean, restricted: boolean, complex_structure: boolean,
            bearer_shares: boolean, answer: boolean>>,
        accounts array<struct<account_no: string, application: string, branch: string,
            status: string, balance: decimal(18,2), expected_count: int,
            expected_amount: decimal(18,2)>>,
        parties {_PARTIES_TYPE}""",
    # Cross-reference from source to target customer and account numbers.
    "key_xref": "xref_id bigint, kind string, source_no string, target_no string, flag string",
    # Monitored customers of the acquiring bank.
    "customer_master": f"""
        customer_key string, customer_no string, id_number string, customer_type string,
        full_name string, native_name string, branch string, opened timestamp_ntz,
        nationality string, record_status string, risk_level string, risk_score decimal(7,2),
        sar_filed boolean, sar_updated timestamp_ntz, complex_structure boolean, restricted string,
        answer boolean, customer_level int, offshore string, suspicious string, occupation string,
        job_title string, industry string, employer string,
        ext struct<flag_mask: int, bearer_shares: boolean>,
        accounts array<struct<account_no: string, application: string>>,
        parties {_PARTIES_TYPE},
        reviews array<struct<review_date: date, status: string>>,
        cases array<struct<family: string, batch_no: int, status: int, queue: string,
            complex_structure: boolean, bearer_shares: boolean, restricted: boolean,
            flag_mask: int, answer: boolean>>,
        filings array<struct<filed: timestamp_ntz, scenario: string, remark: string>>""",
    # Monthly totals and transaction details: staged (bank SOURCE) and loaded (bank TARGET).
    "txn_history": """
        customer_key string, bank string, record_type string, application string,
        account_no string, yyyymm string, txn_date date, reference string,
        total_amt decimal(18,2), credit_amt decimal(18,2), debit_amt decimal(18,2),
        total_cnt int, credit_cnt int, debit_cnt int,
        total_min decimal(18,2), credit_min decimal(18,2), debit_min decimal(18,2),
        total_max decimal(18,2), credit_max decimal(18,2), debit_max decimal(18,2)""",
    # Customers of the core-banking and private-bank systems.
    "core_customer": """
        customer_seq bigint, source_system string, customer_id string, customer_type string,
        id_type string, english_name string, native_name string, english_address string,
        native_address string, country string, phone_country string, phone string,
        guarantor string, guarantor_status string, financial_institution string,
        private_bank string, sector string, industry string, opened string, established string,
        status string, segment string,
        kyc struct<status: string, occupation: string, purposes: string>,
        holders array<struct<origin: string, holder_no: int, holder_id: string,
            holder_type: string, english_name: string, native_name: string, established: string,
            status: string>>,
        joint_accounts array<struct<joint_id: string, status: string>>,
        statements array<struct<basis: string, variant_code: string, statement_no: int,
            period_months: int, currency: string,
            line_items: array<struct<item_code: string, amount: decimal(18,2)>>>>,
        assessments array<struct<form_no: string, form_version: string, grade: string,
            default_rate: decimal(7,4), tool: string, assessed: string, reasons: array<string>>>""",
    # Deposit and loan accounts.
    "core_account": f"""
        account_seq bigint, customer_seq bigint, customer_id string, kind string,
        account_no string, sub_no string, branch string, ledger string, product string,
        status string, currency string, balance decimal(18,2), opened string, maintained string,
        last_txn string, transfer_account string, case_status string, dormant string,
        special_status string, balance_statuses array<string>, node_id bigint,
        loan {_TERMS_TYPE}, bill {_TERMS_TYPE}""",
    # Credit facility hierarchies: one row per node.
    "facility_node": """
        node_id bigint, parent_id bigint, facility_id bigint, customer_seq bigint,
        facility_status string, node_type string, status string, subject string, currency string,
        approved decimal(18,2), outstanding decimal(18,2), syndication string,
        collateral array<struct<collateral_no: string, collateral_type: string, status: string,
            pledge_rate: decimal(5,2), allocation_rate: decimal(5,2)>>""",
    # Wire transfers and accounting vouchers. Rows with the same txn_id are duplicates.
    "core_txn": """
        txn_id bigint, kind string, reference string, customer_id string, branch string,
        txn_date string, loaded timestamp_ntz, record_type string, status string, currency string,
        amount decimal(18,2), bank_name string, ordering_bic string, intermediary_bic string,
        beneficiary_bic string, originator_1 string, originator_2 string, beneficiary_1 string,
        beneficiary_2 string, ledger string, principal decimal(18,2), interest decimal(18,2),
        function_code string, agent string""",
    # Messages submitted to screening, with the screening engine's hits.
    "payment_message": """
        message_key bigint, created timestamp_ntz, bank string, reference string,
        message_type string, file_name string, body string, outcome string, elapsed_ms int,
        hits array<struct<field_path: string, detected_name: string, term: string,
            list_name: string, entity_no: bigint, rule_code: string, verdict: string>>""",
    # Customer name aliases.
    "customer_alias": """
        alias_id bigint, customer_seq bigint, alias_type string, alias_name string""",
    # Codes, settings and rates: one row per code_set and code.
    "code_lookup": """
        code_set string, code string, label string, kind string, version_no int,
        created_text string, created_by string, group_nos array<int>,
        rates array<struct<rate_type: string, updated: string, rate: decimal(14,6)>>""",
    # The application event log.
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match the declared schema."""


def validate_schema(
    label: str, actual: StructType, expected: StructType, exact: bool = False
) -> None:
    """Raise SchemaMismatchError listing every missing or mistyped column.

    If ``exact`` is true, undeclared columns are also errors.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if exact:
        errors += [
            f"column {name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(f"{label}: {'; '.join(errors)}")
