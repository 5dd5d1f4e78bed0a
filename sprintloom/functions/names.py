"""Safe references to columns whose names come from input data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
