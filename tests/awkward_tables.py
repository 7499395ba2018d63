"""Generate random edge-case tables that still satisfy the source contracts. All data is synthetic.

Every column, array, array element and field may be null. Values are sampled from small pools of
boundary cases, so keys collide often. The data is skewed: the first value of each pool appears in
about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.sources.schemas import SCHEMAS

NULL_SHARE, HOT_SHARE = 0.08, 0.3


def with_spelling_variants(*texts: str) -> list[str]:
    variants = [
        variant for text in texts[:4] for variant in (text.lower(), f"{text}  ")
    ]
    return [*texts, *variants, "", " "]


def to_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts]


NAMES = with_spelling_variants(
    "Acme Trading Ltd",
    "Zoë Müller",
    "Zoe Muller",
    "Müller, Zoë",
    "王小明",
    'Al "Ace" O\'Neil',
    " Lead\tTab",
    "Two\r\nLines",
    "Back\\slash\\",
    "Acme  Trading\nLtd",
    "#hash",
    "x" * 130,
)
CUSTOMER_NUMBERS = with_spelling_variants(*(f"C{n}" for n in range(90)), "SUSPENSE001")
SHORT_ACCOUNTS = ["1", "2", "02", "M1", "74001", "A7", "9" * 26, "N1", "", "  "]
ACCOUNTS = [*SHORT_ACCOUNTS, "M2", "MA7", "M"]
DAYS = [
    "20260630",
    "20260601",
    "20260531",
    "20260624",
    "20260623",
    "20260701",
    "20240229",
    "20230229",
    "00000000",
    "17521231",
    "17530101",
    "2026063",
    "20260630\n",
    "",
]
SOURCE_KEYS = [f"S{n:03}" for n in range(150)]
MASTER_KEYS = [f"K{n:03}" for n in range(70)]
CODES = ["01", "02", "03", "04", "05", "00", "99", " 01"]
CURRENCIES = ["EUR", "JPY", "USD", "GBP", "XXX"]
CATEGORIES = ["A - Owned", "A – Owned", "B - Owned", "Other"]
ID_TYPES = ["Passport", "Vessel", "passport", "Other", "", " "]
LEDGERS = ["1301", "13", "2317", "2327", "232701", "2545", "1151", "2252", "2151", "9"]
SUBJECTS = ["9403", "2000", "4100", "1000", "9413", "9427", "94030"]
AMOUNTS = to_decimals("100.00", "0", "-0.01", "0.05", "-2500.55", "123456789012.34")
CREATED_TIMESTAMPS = [
    "2021-11-15 08:14:00",
    "2021-02-30 09:00:00",
    "2021-11-15",
    "2021-11-15 08:14:00.5",
    "",
]
REFERENCES = with_spelling_variants("R1", "R2", "1 2", "R3", "C0_1", "C1_2") + [
    "11",
    " 11 ",
    "12",
]
TIMESTAMPS = [
    datetime(2026, 7, 1, 9),
    datetime(2026, 7, 2),
    datetime(2026, 7, 2, 23, 59, 59, 999999),
    datetime(2026, 7, 1),
    datetime(2026, 7, 3),
    datetime(2026, 6, 30, 16),
    datetime(2026, 6, 21),
    datetime(2026, 6, 1),
    datetime(2026, 6, 20, 15, 59),
    datetime(2026, 3, 8, 2, 30),
]

# Value pools by field name. A name qualified by its parent array or table takes precedence.
VALUE_POOLS = {
    **dict.fromkeys(
        "full_name native_name alias_name entry_name english_name english_address native_address "
        "bank_name originator_2 beneficiary_1 detected_name list_name employer".split(),
        NAMES,
    ),
    **dict.fromkeys(
        "address city country remark".split(), ["Port", "port ", "", "é" * 130]
    ),
    **dict.fromkeys(
        "customer_no customer_id source_no target_no".split(), CUSTOMER_NUMBERS
    ),
    **dict.fromkeys(
        "updated opened established maintained last_txn dated dob".split(), DAYS
    ),
    **dict.fromkeys(
        "guarantor financial_institution private_bank dormant offshore suspicious restricted "
        "deleted".split(),
        ["N", "Y", "Y", "y"],
    ),
    **dict.fromkeys(
        "occupation job_title industry queue scenario tool collateral_type holder_type case_status "
        "balance_statuses item_code form_no collateral_no rule_code phone phone_country segment "
        "application created_by reasons".split(),
        [*CODES, ""],
    ),
    **dict.fromkeys(
        "ordering_bic intermediary_bic beneficiary_bic".split(), ["AAAAXA2X", "AAAAX"]
    ),
    **dict.fromkeys(
        "default_rate pledge_rate allocation_rate".split(),
        to_decimals("0.05", "0", "100"),
    ),
    "account_no": ACCOUNTS,
    "agent": ["ONLINE", "TELLER"],
    "assessed": ["2024/02/29", "2023/02/29", "2024/2/9", "0000/01/01"],
    "basis": ["IFRS", "GAAP", "TAX"],
    "beneficiary_2": ["", " Ltd", "\tLtd"],
    "branch": ["01", "25", "1234", "12345", ""],
    "created_text": CREATED_TIMESTAMPS,
    "currency": CURRENCIES,
    "customer_type": ["P", "N", "X"],
    "date_type": ["Date of Birth", "Date of Birth", "Other"],
    "day_text": ["3", "03", "29", "31", "0", "x"],
    "family": ["PERIODIC", "ONBOARDING", "ONBOARDING", "OTHER"],
    "facility_status": ["04", "05", "20", "40", "90"],
    "field_path": ["59", "50K", "59 "],
    "flag_mask": [2, 10, 0, 1, 255, 128, -1, 2**31 - 1],
    "form_version": ["A", "OLD", "B", "DRAFT"],
    "function_code": ["01", "150000", "029000", "77"],
    "gender": ["Male", "Female", "male"],
    "grade": ["1", "5+", "P1", "10", "D", "d", "Z"],
    "guarantor_status": ["000", "001", "002", "003", "004"],
    "holder_id": REFERENCES,
    "id_number": with_spelling_variants("ID1", "ID2", "ID3", "7" * 50),
    "id_type": ID_TYPES,
    "joint_id": CUSTOMER_NUMBERS[:60],
    "ledger": LEDGERS,
    "level_2": ["Other", "Sanctions Lists"],
    "level_3": CATEGORIES,
    "list_refs": [
        "ISLAND treasury list",
        "Other list",
        "",
        "r" * 399,
        "s" * 388,
        "t" * 399 + " ",
    ],
    "month_text": ["Feb", "FEB", "2", "02", "13", "dec", "February"],
    "open_date": [
        "2020-02-29",
        "20200229",
        "2020-02-29 10:11:12.123",
        "2021-02-29",
        "2020-02-29T1",
        "",
    ],
    "origin": ["CORE", "PRIVATE", "PORTAL", "OTHER"],
    "originator_1": ["/123", "123", ""],
    "outcome": ["SUCCESS", "FAILED", "OTHER"],
    "party_role": ["OTH", "BOD", "MS", "APP", "LA", "XX"],
    "period_months": [12, 12, 6],
    "product": ["301", "LL", "LN", "NG", "02", "3"],
    "products": ["A|B", "A|A| |b ", "|", "", "A"],
    "property_bits": [1, 0, 2, 3, -1],
    "purposes": ["01;06", "04;05;;zz", "A|B|", "", "01~02"],
    "record_status": ["O", "O", "C"],
    "reference": REFERENCES,
    "risk_level": ["L", "M", "H", "h", ""],
    "sector": ["00706", "00717", "00102", "1"],
    "special_status": ["00", "x01x", ""],
    "status": ["1", "1", "0"],
    "sub_no": ["1", " 2 ", ""],
    "subject": SUBJECTS,
    "subtype": ["AKA", "OSN"],
    "subtypes": ["A|B", "a |C||", " ", "B"],
    "syndication": ["GEN", "AP", "AR", "NO"],
    "term": [*(f"t{n}" for n in range(14)), " T1 ", "", " "],
    "transfer_account": ["0" * 16, "", "1", " "],
    "variant_code": ["2", "1", "10"],
    "verdict": ["FALSE_HIT", "TRUE_HIT", "OPEN"],
    "year_text": ["1980", "1981", "80", "0000"],
    "yyyymm": ["202501", "202502", "202503"],
    "cases.status": [1, 3],
    "collateral.status": ["05", "01"],
    "risks.review_date": [
        "2026-08-01",
        "2026-01-01",
        "2027-01-01",
        "2026-02-30",
        "2026-8-1",
    ],
    "reviews.status": ["P", "L"],
    "risks.risk_score": to_decimals("80", "0", "-5", "40", "99", "999999999999999999"),
    "customer_master.risk_score": to_decimals("80", "70", "99", "69.99", "99.01", "-5"),
    "core_account.kind": ["LOAN", "CASH", "TIME", "TIME", "TIME "],
    "core_account.status": ["00", "07", "01", "A", "4", "00 "],
    "core_customer.customer_type": [*CODES, "P", "N"],
    "core_customer.id_type": ["11", "31"],
    "core_customer.source_system": ["CORE", "CORE", "PRIVATE", "OTHER"],
    "core_txn.kind": ["VOUCHER", "WIRE_IN", "WIRE_OUT", "OTHER"],
    "core_txn.record_type": ["M", "M", "D"],
    "core_txn.reference": [*REFERENCES, *(f"W{n}" for n in range(40))],
    "core_txn.status": ["OK", "OK", "AMENDMENT"],
    "core_txn.txn_date": DAYS,
    "events.event_type": ["error", "error", "view", "Error"],
    "events.props": [
        '{"k": 1}',
        '{"k": 10}',
        '{"k":16}',
        '{"k": "10"}',
        " a\r\n\nb ",
        "[10]",
        "",
    ],
    "events.ts": [
        datetime(2024, 3, 10, 2) + timedelta(seconds=s) for s in range(0, 200_000, 1230)
    ],
    "facility_node.node_type": ["2", "1"],
    "feed_entity.status": ["Active", "Inactive", "inactive"],
    "key_xref.flag": ["1", "2", "2", "3", ""],
    "key_xref.kind": ["CUSTOMER"],
    "list_entry.entry_name": NAMES + with_spelling_variants("ID1", "ID2", "ID3"),
    "list_entry.group_no": [1, 2, 3, 5, 10, 27, 29, 99],
    "list_entry.store": ["GLOBAL", "BRANCH", "INCOMING", "OTHER"],
    "payment_message.bank": ["XA", "xa", ""],
    "payment_message.body": [
        "{4:\r\nZoë\r\n-}",
        " a < & ]]> d\n",
        "",
        " \t\r\n",
        '<a b="\\"/>',
    ],
    "payment_message.elapsed_ms": [100, 0, 59_999, 60_000, 2**31 - 1],
    "payment_message.file_name": [
        *(
            f"X{bank}_20260601_A_{n}_1.txt"
            for bank in "ABZ"
            for n in range(ord(bank), 130, 3)
        ),
        "XA_1_a_65_2.txt",
        "XA__r_1.txt",
        "XA_1___1.txt",
        "X.txt",
        "YA_1_r_1.txt",
        "XA_1_r_1.bak",
        "X y.txt",
    ],
    "payment_message.message_type": ["MT103", "pacs.008", "pacs.008", "other"],
    "payment_message.reference": with_spelling_variants(
        *(f"P{n}{run}" for n in range(25) for run in "ab"), "x"
    ),
    "txn_history.bank": ["SOURCE", "TARGET", "TARGET", "OTHER"],
    "txn_history.customer_key": SOURCE_KEYS[:60] + MASTER_KEYS[:20],
    "txn_history.record_type": [
        "WIRE MTHLY FACT",
        "WIRE MTHLY SMRY",
        "ATM_CSH MTHLY FACT",
        "DCD MTHLY SMRY",
        "WIRE FACT",
        "ACH FACT",
        "TTL FACT",
        "WIRE FACT ",
        "wire FACT",
    ],
    **dict.fromkeys(
        "entity_id customer_seq node_id parent_id".split(), list(range(100))
    ),
}

# Per table: row count, sequential id column and non-nullable columns.
TABLE_SPECS = {
    "feed_entity": (90, "entity_id", []),
    "list_entry": (1500, "entry_id", ["store"]),
    "customer_buffer": (len(SOURCE_KEYS), None, []),
    "key_xref": (130, "xref_id", ["kind"]),
    "customer_master": (len(MASTER_KEYS), None, []),
    "txn_history": (6000, None, ["bank"]),
    "core_customer": (200, "customer_seq", ["source_system"]),
    "core_account": (400, "account_seq", ["kind"]),
    "facility_node": (90, "node_id", []),
    "core_txn": (400, "txn_id", ["kind", "loaded"]),
    "payment_message": (400, "message_key", []),
    "events": (600, None, ["event_id"]),
    "customer_alias": (150, "alias_id", []),
}

CODE_SETS = {
    **dict.fromkeys(
        "BRANCH FUNCTION QUEUE OCCUPATION JOB_TITLE INDUSTRY COLLATERAL_TYPE TOOL SCENARIO "
        "WIRE_LIST WIRE_RULE SCREEN_POINT".split(),
        CODES[:5],
    ),
    "SUBJECT": SUBJECTS[:4],
    "SCREENED_ID_TYPE": ID_TYPES[:2],
    "OWNERSHIP_CATEGORY": ["A - Owned", "B - Owned"],
    "SETTING": ["ALIAS_STRENGTH", "OTHER_ID_CODE", "SHORT_NAME_LENGTH"],
    "ROUTE": ["XA", "XB"],
    "CURRENCY": CURRENCIES[:4],
    "GLOBAL_GROUP": ["1", "10", "27"],
    "BRANCH_GROUP": ["1", "2", "3", "5", "099", "x"],
    "INCOMING_GROUP": ["1", "2", "3", "5", "10", "27", "01", "1234567890"],
}
CODE_KINDS = {
    "CURRENCY": ["M/D", "D/M"],
    "SCREEN_POINT": ["CUSTOMER", "PAYMENT"],
    "WIRE_LIST": ["Y", "N"],
}
VALUE_POOLS |= {
    "code_lookup.kind": ["1", "2", "6", "7"],
    "group_nos": [6, 7, 1, 11],
    "label": ["3", "2", "Padded  ", "1"],
    "rate": to_decimals("0.7", "3", "108.444221", "0", "-1", "0.015625", "2048"),
    "rate_type": ["DBU", "DBU", "OBU"],
}

# Cases that random sampling does not produce: a newly listed name that matches a customer, and an
# account that exceeds its expected activity.
_HOT_ACCOUNT = {"account_no": "77", "application": "01"}
FIXED_ROWS = {
    "feed_entity": [
        {"entity_id": 900, "aliases": [{"alias_name": "Nova", "property_bits": 1}]}
    ],
    "customer_alias": [{"alias_id": 900, "customer_seq": 1, "alias_name": "Novak"}],
    "customer_buffer": [
        {
            "source_key": "S900",
            "customer_no": "C900",
            "accounts": [_HOT_ACCOUNT | {"expected_count": 0}],
        }
    ],
    "txn_history": [
        {
            "bank": "SOURCE",
            "customer_key": "S900",
            "record_type": "DCD MTHLY SMRY",
            **_HOT_ACCOUNT,
        }
        | {"yyyymm": month, "total_cnt": 1}
        for month in ("202412", "202501", "202501", "202503", "202500")
    ],
}


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool: list):
        return pool[0] if self.random.random() < HOT_SHARE else self.random.choice(pool)

    def value(self, parent: str, name: str, dtype: pa.DataType, nullable: bool = True):
        if nullable and self.random.random() < NULL_SHARE:
            return None
        if pa.types.is_struct(dtype):
            return {
                field.name: self.value(name, field.name, field.type) for field in dtype
            }
        if pa.types.is_list(dtype):
            size = self.random.choice([0, 1, 1, 2, 3, 6])
            items = [self.value(parent, name, dtype.value_type) for _ in range(size)]
            return items + items[:1] if self.random.random() < 0.1 else items
        return self.pick(self.pool(parent, name, dtype))

    def pool(self, parent: str, name: str, dtype: pa.DataType) -> list:
        if f"{parent}.{name}" in VALUE_POOLS:
            return VALUE_POOLS[f"{parent}.{name}"]
        if pa.types.is_boolean(dtype):
            return [False, True]
        if pa.types.is_timestamp(dtype):
            return TIMESTAMPS
        if pa.types.is_date(dtype):
            return [date(2026, 8, 1), date(2026, 12, 1), date(2025, 1, 1)]
        if pa.types.is_string(dtype):
            return VALUE_POOLS.get(name, CODES)
        return VALUE_POOLS.get(
            name, AMOUNTS if pa.types.is_decimal(dtype) else [1, 2, 3, 0, -1]
        )

    def row(self, table: str, schema: pa.Schema, non_null_cols: list[str]) -> dict:
        return {
            f.name: self.value(table, f.name, f.type, f.name not in non_null_cols)
            for f in schema
        }

    def rows(self, table: str, schema: pa.Schema) -> list[dict]:
        if table == "code_lookup":
            return [
                self.code(schema, name, code)
                for name in CODE_SETS
                for code in CODE_SETS[name]
            ]
        row_count, id_col, non_null_cols = TABLE_SPECS[table]
        rows = [self.row(table, schema, non_null_cols) for _ in range(row_count)]
        for index, row in enumerate(rows):
            if id_col:
                row[id_col] = index
            if table == "customer_master":
                row["customer_key"] = MASTER_KEYS[index]
            if table == "customer_buffer":
                row["source_key"] = row["source_key"] and SOURCE_KEYS[index]
            if table == "key_xref" and index % 10 == 0:
                source = self.pick(SHORT_ACCOUNTS)
                target = self.pick(["N1", "N2", "2", None])
                row.update(
                    kind="ACCOUNT", source_no=source.rjust(25, "0"), target_no=target
                )
        if table in ("customer_buffer", "txn_history", "core_txn", "events"):
            rows += [self.pick(rows) for _ in range(row_count // 3)]
        self.random.shuffle(rows)
        return rows

    def code(self, schema: pa.Schema, code_set: str, code: str) -> dict:
        row = self.row("code_lookup", schema, []) | {"code_set": code_set, "code": code}
        if row["kind"] and code_set in CODE_KINDS:
            row["kind"] = self.pick(CODE_KINDS[code_set])
        # The primary sanctions list must be a name list, or a sync would not affect screening.
        return row | {"kind": "1"} if (code_set, code) == ("GLOBAL_GROUP", "1") else row


def write_edge_case_tables(output_dir: Path, seed: int | None) -> Path:
    """Write all source tables to ``output_dir``. If ``seed`` is None, the tables are empty."""
    generator = _RowGenerator(seed)
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            []
            if seed is None
            else generator.rows(table, schema) + FIXED_ROWS.get(table, [])
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return output_dir
