"""Column expressions for cleansing bank data, using only Spark built-ins (no Python UDFs)."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
