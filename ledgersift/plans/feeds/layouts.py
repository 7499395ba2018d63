"""Column order of each interface file. Consumers read by position, so change with care."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """A consumer's ordered ``fields``. Fields missing from the feed get a constant or stay blank."""

    fields: Sequence[str]
    constants: Mapping[str, str] = field(default_factory=dict)


CUSTOMER = """
    customer_seq customer_id customer_type customer_name address country phone industry birth_date
    incorporation_date opened is_employee occupation record_status segment processing_date
""".split()

MULTI_SOURCE_CUSTOMER = """
    customer_seq row_no source_system customer_id customer_type customer_name record_status segment
    purposes birth_date incorporation_date processing_date
""".split()

SHAREHOLDER = """
    customer_seq customer_id party_type party_id party_name native_name birth_date status
    processing_date
""".split()

RELATED_PARTY = """
    customer_seq customer_id origin party_type party_id party_name birth_date status processing_date
""".split()

ACCOUNT = """
    account_seq account_nbr application_code customer_id branch_nbr opening_date account_status
    last_activity processing_date
""".split()

LOAN = [*ACCOUNT, "loan_amount", "repaid_amount"]

WIRE = """
    txn_id reference customer_id direction txn_date amount_in amount_out bank_name
    originator_country intermediary_country beneficiary_country originator_id originator_name
    beneficiary_name processing_date
""".split()

OTHER_TRANSACTION = """
    txn_id section customer_id reference txn_date application_code amount_in amount_out
    function_code function_name teller_type processing_date
""".split()

# The monitoring system's full account record, and the fields specific to certain account types.
_FULL_ACCOUNT_FIELDS = """
    account_nbr application_code customer_id branch_nbr branch_name account_type_code
    account_type_desc officer_nbr officer_name current_balance available_balance opening_date
    closed_date account_status overdraft_limit last_activity loan_amount repaid_amount
    advance_repayment term_month maturity_date collateral_flag collateral_type_code
    collateral_type_desc opening_method_code opening_method_desc product_code product_desc
    account_purpose_code account_purpose_desc past_due_amount delinquent_flag core_system
    processing_date
""".split()
_LOAN_ONLY_FIELDS = """
    loan_amount repaid_amount advance_repayment collateral_flag collateral_type_code
    collateral_type_desc past_due_amount delinquent_flag
""".split()
_FIXED_TERM_FIELDS = ["term_month", "maturity_date"]

_FULL_DEPOSIT_FIELDS = [
    name for name in _FULL_ACCOUNT_FIELDS if name not in _LOAN_ONLY_FIELDS
]
_LOAN_CONSTANTS = {
    "advance_repayment": "0",
    "term_month": "0",
    "collateral_flag": "Y",
    "past_due_amount": "0",
    "core_system": "CORE",
}
ACCOUNT_INTERFACES = {
    "loan_feed": Layout(_FULL_ACCOUNT_FIELDS, _LOAN_CONSTANTS),
    "time_deposit_feed": Layout(_FULL_DEPOSIT_FIELDS, {"core_system": "CORE"}),
    "cash_account_feed": Layout(
        [name for name in _FULL_DEPOSIT_FIELDS if name not in _FIXED_TERM_FIELDS]
    ),
}
