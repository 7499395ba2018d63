"""Customer feeds: open/closed status, classification and customer attributes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, trim, when, year

from ledgersift.functions.dates import compact_text, parse_date
from ledgersift.functions.lists import recode_tokens
from ledgersift.functions.text import has_text, recode, without_controls, to_yes_no
from ledgersift.operators.numbering import add_row_numbers
from ledgersift.stamp import processing_date

PERSON, COMPANY = "P", "N"
CUSTOMER_TYPES = {"01": PERSON, "02": COMPANY, "03": PERSON, "04": COMPANY}
GUARANTOR_STATUSES = {"000": "O", "001": "C", "002": "O", "003": "C"}

# Maps the core system's account purpose codes to the monitoring system's, by customer type.
PURPOSES = {
    COMPANY: {"01": "A01", "02": "A02", "03": "A03", "04": "A05", "05": "A09"},
    PERSON: {
        "01": "A02",
        "02": "A03",
        "03": "A04",
        "04": "A06",
        "05": "A07",
        "06": "A09",
    },
}

# A line under an umbrella subject counts as a product only if its own subject is in PRODUCT_SUBJECTS.
UMBRELLA_SUBJECTS = ["2000", "2100", "4000", "4100"]
PRODUCT_SUBJECTS = [
    str(n) for n in (*range(9403, 9413), *range(9415, 9418), *range(9419, 9428))
]

SPECIAL_SECTOR = "00706"
F1_SECTOR = "00717"
STAFF_SECTOR = "00102"
SUSPENSE_CUSTOMER = "SUSPENSE001"
EXCLUDED_ID_TYPE = "31"
UNKNOWN_INDUSTRY = "999999"
EARLIEST_YEAR = 1753

# Grace period during which a new customer without products stays open, for each of the two rule sets.
ACTIVITY_GRACE_DAYS = 30
CLASS_GRACE_DAYS = 7

# Status and segment by customer class. Unlisted classes default to the core system's status and CB.
CLASS_STATUSES = {"B1_OPEN": "O", "B1_CLOSE": "C", "C1": "O", "D1": "C", "E1": "C"}
CLASS_SEGMENTS = {
    "A1": "ID",
    "B1_CLOSE": "NCR",
    "C1": "NCR",
    "D1": "NCR",
    "E1": "NCR",
    "F1": "ID",
}

_IS_DEPOSIT_SQL = "kind IN ('CASH', 'TIME')"


def to_record_status(status_col: str = "status") -> Column:
    """Map the core system's active status 1 to O (open), and anything else to C (closed)."""
    return when(col(status_col) == "1", "O").otherwise("C")


def with_activity_status(
    customers: DataFrame, accounts: DataFrame, facilities: DataFrame, run_date: date
) -> DataFrame:
    """Return core customers with an activity-based ``record_status``.

    Guarantors use their own status codes. Other customers are open during the grace period, and
    after that only if they have an active deposit or credit line.
    """
    active_deposits = accounts.filter(
        f"""{_IS_DEPOSIT_SQL} AND dormant <> 'Y' AND (
              array_contains(balance_statuses, '01')
              OR case_status = '01' AND product <> '02' AND NOT contains(special_status, '01'))"""
    )
    active_lines = facilities.filter("facility_status = '05'")
    owners = active_deposits.select("customer_seq").union(
        active_lines.select("customer_seq")
    )
    active_customers = owners.distinct().withColumn("is_active", lit(True))
    is_new = parse_date("opened") >= run_date - timedelta(days=ACTIVITY_GRACE_DAYS)
    guarantor_status = recode(
        "guarantor_status", GUARANTOR_STATUSES, to_record_status()
    )
    status = (
        when(col("guarantor") == "Y", guarantor_status)
        .when(is_new | col("is_active"), "O")
        .otherwise("C")
    )
    flagged = _filter_core_customers(customers).join(
        active_customers, "customer_seq", "left"
    )
    return flagged.withColumn("record_status", status).drop("is_active")


def with_holdings(
    customers: DataFrame, accounts: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return core customers with ``deposit_count``, ``facility_count`` and ``has_products``.

    A credit line whose facility has ended still counts while it has an outstanding balance.
    """
    parents = facilities.selectExpr("node_id AS parent_id", "subject AS parent_subject")
    lines = (
        facilities.filter("""node_type = '2' AND status = '1' AND (
                 facility_status IN ('04', '05')
                 OR facility_status IN ('20', '40') AND outstanding <> 0)""")
        .join(parents, "parent_id")
        .filter(
            ~col("parent_subject").isin(UMBRELLA_SUBJECTS)
            | col("subject").isin(PRODUCT_SUBJECTS)
        )
    )
    deposits = accounts.filter(f"{_IS_DEPOSIT_SQL} AND case_status = '01'")
    counts = (
        deposits.selectExpr("customer_seq", "true AS is_deposit")
        .union(lines.selectExpr("customer_seq", "false"))
        .groupBy("customer_seq")
        .agg(
            expr("count_if(is_deposit) AS deposit_count"),
            expr("count_if(NOT is_deposit) AS facility_count"),
        )
    )
    return (
        _filter_core_customers(customers)
        .join(counts, "customer_seq", "left")
        .fillna(0, ["deposit_count", "facility_count"])
        .withColumn("has_products", expr("deposit_count + facility_count > 0"))
    )


def with_classification(
    holdings: DataFrame, run_date: date, suspense_customer_id: str = SUSPENSE_CUSTOMER
) -> DataFrame:
    """Add ``customer_class``, ``record_status`` and ``segment`` to :func:`with_holdings` output."""
    is_guarantor = expr("guarantor <=> 'Y'")
    is_institution = expr("financial_institution <=> 'Y'")
    is_regular = ~is_guarantor & ~is_institution
    is_special = col("sector") == SPECIAL_SECTOR
    has_products = col("has_products")
    grace_start = run_date - timedelta(days=CLASS_GRACE_DAYS)
    grace_end = processing_date(run_date)
    is_new = col("opened").between(compact_text(grace_start), compact_text(grace_end))
    is_guarantor_only = is_guarantor & ~is_institution & ~has_products
    customer_class = (
        when(is_regular & is_special, when(has_products, "A2").otherwise("A1"))
        .when(is_regular & ~is_special & has_products, "B2")
        .when(is_regular & ~is_special, when(is_new, "B1_OPEN").otherwise("B1_CLOSE"))
        .when(is_institution & ~is_guarantor & is_special & ~has_products, "C1")
        .when(is_guarantor_only & ~is_special, "D1")
        .when(is_guarantor_only & is_special, "E1")
        .when(col("sector") == F1_SECTOR, "F1")
        .otherwise("ELSE")
    )
    class_status = recode("customer_class", CLASS_STATUSES, to_record_status())
    status = when(col("customer_id") == suspense_customer_id, "C").otherwise(
        class_status
    )
    return holdings.withColumn("customer_class", customer_class).withColumns(
        {
            "record_status": status,
            "segment": recode("customer_class", CLASS_SEGMENTS, "CB"),
        }
    )


def classified_feed(
    customers: DataFrame, accounts: DataFrame, facilities: DataFrame, run_date: date
) -> DataFrame:
    """Build the core customer feed, preferring English names and validating dates."""
    classified = with_classification(
        with_holdings(customers, accounts, facilities), run_date
    )
    established = when(
        year(parse_date("established")) >= EARLIEST_YEAR, col("established")
    )
    return classified.withColumn(
        "customer_type", recode("customer_type", CUSTOMER_TYPES)
    ).select(
        "customer_seq",
        "customer_id",
        "customer_type",
        coalesce("english_name", "native_name").alias("customer_name"),
        coalesce("english_address", "native_address").alias("address"),
        "country",
        concat_ws("", "phone_country", "phone").alias("phone"),
        coalesce("industry", lit(UNKNOWN_INDUSTRY)).alias("industry"),
        *_birth_and_incorporation_dates(established, otherwise=lit("")),
        "opened",
        to_yes_no(col("sector") == STAFF_SECTOR).alias("is_employee"),
        expr("if(kyc.status = '1', kyc.occupation, NULL) AS occupation"),
        "record_status",
        "segment",
        lit(compact_text(processing_date(run_date))).alias("processing_date"),
    )


def multi_source_feed(
    customers: DataFrame, accounts: DataFrame, facilities: DataFrame, run_date: date
) -> DataFrame:
    """Combine core and private-bank customers into one feed, numbered in customer id order.

    For a customer in both systems, only the private-bank record is included.
    """
    customers_with_id = customers.filter(has_text("customer_id"))
    eligible = customers_with_id.filter(
        (col("id_type") != EXCLUDED_ID_TYPE) & ~col("private_bank").eqNullSafe("Y")
    )
    core_type = recode(trim("customer_type"), CUSTOMER_TYPES, COMPANY)
    is_person = core_type == PERSON
    segment = when(col("guarantor") == "Y", "NCR").when(is_person, "RB").otherwise("CB")
    purposes = {
        type_code: recode_tokens("kyc.purposes", mapping, ";", "~")
        for type_code, mapping in PURPOSES.items()
    }
    common_cols = ["customer_seq", "source_system", "customer_id", "established"]
    core = with_activity_status(eligible, accounts, facilities, run_date).select(
        *common_cols,
        core_type.alias("customer_type"),
        without_controls("english_name").alias("customer_name"),
        "record_status",
        segment.alias("segment"),
        when(is_person, purposes[PERSON])
        .otherwise(purposes[COMPANY])
        .alias("purposes"),
    )
    private = customers_with_id.filter("source_system = 'PRIVATE'").selectExpr(
        *common_cols,
        "customer_type",
        "english_name AS customer_name",
        "status AS record_status",
        "segment",
        "kyc.purposes",
    )
    default_date = when(col("source_system") == "CORE", "")
    return add_row_numbers(
        core.unionByName(private), ["customer_id", "customer_seq"], "row_no"
    ).select(
        "customer_seq",
        "row_no",
        "source_system",
        "customer_id",
        "customer_type",
        "customer_name",
        "record_status",
        "segment",
        "purposes",
        *_birth_and_incorporation_dates(col("established"), otherwise=default_date),
    )


def _filter_core_customers(customers: DataFrame) -> DataFrame:
    return customers.filter("source_system = 'CORE'")


def _birth_and_incorporation_dates(
    established: Column, otherwise: Column
) -> list[Column]:
    return [
        when(col("customer_type") == type_code, established)
        .otherwise(otherwise)
        .alias(name)
        for type_code, name in ((PERSON, "birth_date"), (COMPANY, "incorporation_date"))
    ]
