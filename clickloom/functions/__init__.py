"""Column expressions that use only Spark built-in functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col
