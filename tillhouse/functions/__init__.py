"""Column expressions. All but those in ``markup`` are built-ins that run inside the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
