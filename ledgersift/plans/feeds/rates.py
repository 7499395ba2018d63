"""Book exchange rates for converting amounts to US dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgersift.functions.lists import greatest_item
from ledgersift.sources.codebook import CodeBook

BOOK_RATE_TYPE = "DBU"
# Quoting convention for currencies quoted in units per US dollar.
PER_DOLLAR = "M/D"

# Multiplying an 18-digit amount by a rate of this type is exact, so results are rounded only once.
RATE_DECIMAL_TYPE = "decimal(18,10)"
USD = "decimal(24,2)"


def get_latest_rates(codes: CodeBook, rate_type: str = BOOK_RATE_TYPE) -> DataFrame:
    """Return the latest valid USD rate for each currency. Rate dates may differ between currencies."""

    def is_valid_quote(quote: Column) -> Column:
        return (
            (quote.rate_type == rate_type)
            & quote.updated.isNotNull()
            & (quote.rate > 0)
        )

    latest_quote = greatest_item(
        F.filter("rates", is_valid_quote), lambda quote: [quote["updated"]]
    )
    # The dividend's trailing zeros give the quotient a scale of 30, enough to round it correctly.
    reciprocal = expr("1.000000000000000 / latest.rate").cast(RATE_DECIMAL_TYPE)
    usd_rate = when(col("kind") == PER_DOLLAR, reciprocal).otherwise(col("latest.rate"))
    return (
        codes.entries("CURRENCY")
        .withColumn("latest", latest_quote)
        .filter("kind IS NOT NULL AND latest IS NOT NULL")
        .select("code", "latest.updated", usd_rate)
        .toDF("currency", "rate_date", "usd_rate")
    )


def with_rate(
    df: DataFrame, rates: DataFrame, currency_col: str, rate_col: str
) -> DataFrame:
    """Add the USD rate for ``currency_col`` as ``rate_col``, defaulting to 1 if there is no rate."""
    joined = df.join(
        rates.select("currency", "usd_rate").toDF(currency_col, rate_col),
        currency_col,
        "left",
    )
    return joined.withColumn(
        rate_col, coalesce(rate_col, lit(1).cast(RATE_DECIMAL_TYPE))
    )
