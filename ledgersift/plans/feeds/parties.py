"""Related-party feeds: directors, shareholders and the members of joint accounts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    when,
)

from ledgersift.functions.dates import compact_to_iso_date
from ledgersift.functions.lists import distinct_items
from ledgersift.functions.text import (
    has_text,
    match_key,
    number_key,
    null_to_empty,
    recode,
)
from ledgersift.operators.graph import connected_components
from ledgersift.operators.joins import lookup_join, semi_join, tiled_join
from ledgersift.operators.rows import explode_children, union_all
from ledgersift.plans.feeds.customers import to_record_status
from ledgersift.runtime import materialize
from ledgersift.stamp import processing_date

# Maps holder type to party type: director, major shareholder or authorized person. Defaults to OTH.
PARTY_TYPES = {"01": "BOD", "02": "MS", "03": "APP"}
# The combined feed also maps holder type 00 to director.
COMBINED_PARTY_TYPES = {"00": "BOD", **PARTY_TYPES}
OTHER_PARTY = "OTH"

EXTERNAL_ORIGINS = ["PRIVATE", "PORTAL"]
MEMBER, ACCOUNT = "JOINT MEMBER", "JOINT ACCOUNT"

_OWNER_COLUMNS = ["customer_seq", "customer_id"]


def shareholder_feed(customers: DataFrame, run_date: date) -> DataFrame:
    """Build the core director and shareholder feed, deriving missing party IDs from the customer ID."""
    fields = customers.schema["holders"].dataType.elementType.names
    holders = explode_children(
        customers, "holders", fields, keep=_OWNER_COLUMNS
    ).filter("origin = 'CORE'")
    fallback_id = concat_ws(
        "_", null_to_empty("customer_id"), null_to_empty(expr("string(holder_no)"))
    )
    return holders.select(
        *_OWNER_COLUMNS,
        recode("holder_type", PARTY_TYPES, OTHER_PARTY).alias("party_type"),
        coalesce("holder_id", fallback_id).alias("party_id"),
        coalesce("english_name", lit(" ")).alias("party_name"),
        "native_name",
        compact_to_iso_date("established").alias("birth_date"),
        to_record_status().alias("status"),
        lit(processing_date(run_date).isoformat()).alias("processing_date"),
    )


def link_joint_parties(
    customers: DataFrame, owner_cols: Sequence[str] = (), party_cols: Sequence[str] = ()
) -> DataFrame:
    """Link the members of each joint account to each other, and the account to its members.

    Each row links ``customer_seq`` (with its ``owner_cols``) to ``party_seq`` (with its ``party_cols``).

    The interface requires member-to-member rows, so the output is quadratic in account size. Large
    accounts are split across tasks to limit skew. Only parties with multiple accounts can produce
    duplicates, so only those rows are shuffled again for deduplication. The small subset of customers
    involved is materialized first, so the pairing join does not rescan the customer table.
    """
    joint_id = explode(_joint_account_ids(lambda _: lit(True))).alias("joint_id")
    owner_projection = ["customer_seq", *owner_cols]
    required_cols = dict.fromkeys([*owner_projection, *party_cols, "joint_accounts"])
    memberships = materialize(
        customers.filter(size("joint_accounts") > 0).select(*required_cols)
    )
    members = memberships.select(
        *owner_projection, joint_id, lit(MEMBER).alias("relation")
    )
    accounts = customers.select(*owner_projection, col("customer_id").alias("joint_id"))
    joint_accounts = materialize(semi_join(accounts, members, "joint_id"))
    owners = members.union(joint_accounts.withColumn("relation", lit(ACCOUNT)))
    ids_by_status = memberships.select(
        col("customer_seq").alias("party_seq"),
        *party_cols,
        _joint_account_ids(lambda status: status == "1").alias("O"),
        _joint_account_ids(lambda status: ~status.eqNullSafe("1")).alias("C"),
    )
    parties = (
        ids_by_status.unpivot(["party_seq", *party_cols], None, "status", "ids")
        .selectExpr(
            "*", "array_size(ids) > 1 AS may_repeat", "explode(ids) AS joint_id"
        )
        .drop("ids")
    )
    pairs = tiled_join(owners, parties, "joint_id", "customer_seq", "party_seq").filter(
        (col("relation") == ACCOUNT) | expr("customer_seq <> party_seq")
    )
    output_cols = [
        "customer_seq",
        "party_seq",
        "relation",
        "status",
        *owner_cols,
        *party_cols,
    ]
    possible_duplicates = pairs.filter("may_repeat").select(output_cols)
    return (
        pairs.filter("NOT may_repeat")
        .select(output_cols)
        .union(possible_duplicates.distinct())
    )


def _joint_account_ids(status_predicate: Callable[[Column], Column]) -> Column:
    """Return a customer's distinct joint account IDs whose membership status matches the predicate."""
    memberships = F.filter(
        "joint_accounts", lambda membership: status_predicate(membership["status"])
    )
    return array_distinct(array_compact(memberships["joint_id"]))


def related_party_feed(customers: DataFrame) -> DataFrame:
    """Combine shareholders, joint holders and parties from two external systems into one schema."""
    name = coalesce("english_name", "native_name")
    birth_date = compact_to_iso_date("established")

    core_holders = distinct_items(
        F.filter("holders", lambda holder: holder["origin"] == "CORE")
    )
    external_holders = F.filter(
        "holders", lambda holder: holder["origin"].isin(EXTERNAL_ORIGINS)
    )
    is_core = col("origin") == "CORE"
    core_type = recode("holder_type", COMBINED_PARTY_TYPES, OTHER_PARTY)
    holders = customers.select(
        *_OWNER_COLUMNS, inline(concat(core_holders, external_holders))
    ).select(
        *_OWNER_COLUMNS,
        "origin",
        when(is_core, core_type).otherwise(col("holder_type")).alias("party_type"),
        expr(
            "if(origin = 'CORE', customer_id || '_' || holder_no, holder_id) AS party_id"
        ),
        when(is_core, name).otherwise(col("english_name")).alias("party_name"),
        birth_date.alias("birth_date"),
        to_record_status().alias("status"),
    )

    party_exprs = {
        "party_type": lit(OTHER_PARTY),
        "party_id": expr("customer_id || '_' || customer_seq"),
        "party_name": name,
        "birth_date": birth_date,
    }
    joint_parties = link_joint_parties(
        customers.withColumns(party_exprs), ["customer_id"], list(party_exprs)
    )
    return holders.unionByName(
        joint_parties.withColumnRenamed("relation", "origin").drop("party_seq")
    )


def joint_networks(customers: DataFrame) -> DataFrame:
    """Group customers into networks: the connected components of their active joint accounts.

    Graph nodes are accounts rather than customers, so only customers with multiple accounts add
    edges, and an account with millions of members is still a single node.
    """
    active_accounts = _joint_account_ids(lambda status: status == "1").alias("accounts")
    members = materialize(
        customers.filter("array_size(joint_accounts) > 0")
        .select("customer_seq", active_accounts)
        .withColumn("node", array_min("accounts"))
    ).filter("node IS NOT NULL")
    edges = members.selectExpr("node AS a", "explode(accounts) AS b")
    components = connected_components(edges.filter("a <> b"))

    # Count each customer only under their ``node`` account to avoid double counting.
    accounts = materialize(
        union_all(
            [members.select("node", "customer_seq"), edges.selectExpr("b AS node")]
        )
        .groupBy("node")
        .agg(
            F.min("customer_seq").alias("first_member"),
            count("customer_seq").alias("members"),
        )
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    networks = accounts.groupBy("component").agg(
        F.min("first_member").alias("network_id"),
        F.sum("members").alias("members"),
        count("*").alias("joint_count"),
    )
    account_networks = lookup_join(
        accounts.select("node", "component"), networks, "component", "inner"
    )
    return lookup_join(members, account_networks, "node", "inner").select(
        "customer_seq", "network_id", "members", "joint_count"
    )


def find_stale_parties(
    master: DataFrame, customers: DataFrame, shareholders: DataFrame
) -> DataFrame:
    """Find parties that are active in the monitoring ``master`` but REMOVED or CLOSED in the core system.

    The feed is upsert-only, so a party deleted upstream keeps raising alerts.
    """
    join_keys = ["number", "party_role", "reference"]
    master_parties = explode_children(
        master,
        "parties",
        ["party_role", "reference", "deleted"],
        keep=["customer_key", "risk_level", number_key("customer_no").alias("number")],
    )
    active_parties = (
        master_parties.filter(
            col("party_role").isin(*PARTY_TYPES.values(), OTHER_PARTY)
        )
        .filter(has_text("reference") & expr("deleted IS NOT TRUE"))
        .withColumn("reference", match_key("reference"))
    )
    core_customers = customers.filter("source_system = 'CORE'").withColumn(
        "number", match_key("customer_id")
    )
    upstream_parties = (
        shareholders.select(
            match_key("customer_id"), "party_type", match_key("party_id"), "status"
        )
        .toDF(*join_keys, "status")
        .groupBy(join_keys)
        .agg(expr("bool_or(status = 'O') AS is_open"))
    )
    return (
        lookup_join(
            semi_join(active_parties, core_customers, "number"),
            upstream_parties,
            join_keys,
        )
        .filter("is_open IS NOT TRUE")
        .withColumn("reason", expr("if(is_open IS NULL, 'REMOVED', 'CLOSED')"))
        .select("customer_key", "party_role", "reference", "reason", "risk_level")
        .distinct()
    )
