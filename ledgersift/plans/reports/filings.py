"""Extract suspicious-activity filings for an examiner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ledgersift.functions.text import number_key
from ledgersift.operators.joins import semi_join
from ledgersift.sources.codebook import CodeBook


def get_customer_filings(
    master_df: DataFrame, requested_df: DataFrame, codes: CodeBook
) -> DataFrame:
    """Return each requested ``customer_no``'s filings, with the full remark and scenario."""
    join_key = number_key("customer_no").alias("number")
    with_filings_df = master_df.filter("array_size(filings) > 0").select("*", join_key)
    customer_cols = ["customer_key", "customer_no", "full_name"]
    return (
        semi_join(with_filings_df, requested_df.select(join_key), "number")
        .select(*customer_cols, inline("filings"))
        .join(codes.labels("SCENARIO", "scenario", "scenario_name"), "scenario", "left")
        .select(*customer_cols, "filed", "scenario", "scenario_name", "remark")
    )
