"""A persistent table that appends each load exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, raise_error, when
from pyspark.sql.types import IntegralType, StructField, StructType

from jobtrail.operators.joins import lookup_join
from jobtrail.operators.tables import fits_data_type
from jobtrail.sources.scratch import materialize
from jobtrail.sources.stored import StoredTable


class LoadTable:
    """A Parquet table with the schema ``columns``, created if missing. A load is all rows sharing a ``load_id``."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.schema = StructType.fromDDL(columns)
        self._table = StoredTable(spark, path, columns)
        if not self._table.exists():
            self._table.replace(self.read())

    def append(self, df: DataFrame) -> None:
        """Atomically append whole loads, matching columns by position and skipping loads already stored.

        Every column must have its declared type, or be an integer whose values fit. Other input is rejected.
        """
        conformed_df = self._conformed(df)
        load_ids = materialize(conformed_df.select("load_id").distinct())
        min_id, max_id, n_null_ids = load_ids.agg(
            F.min("load_id"), F.max("load_id"), count_if(isnull("load_id"))
        ).first()
        if n_null_ids:
            raise ValueError("every row needs a load_id")
        # The range filter is pushed down, so file statistics skip stored loads outside the incoming id range.
        existing_ids = (
            self.read()
            .select("load_id")
            .filter(col("load_id").between(min_id, max_id))
            .distinct()
        )
        new_ids = materialize(load_ids.join(existing_ids, "load_id", "left_anti"))
        if not new_ids.isEmpty():
            self._table.append(
                lookup_join(conformed_df, new_ids, "load_id", "left_semi")
            )

    def _conformed(self, df: DataFrame) -> DataFrame:
        if len(df.columns) != len(self.schema):
            raise ValueError(
                f"the table has the columns {self.schema.names}, but got {df.columns}"
            )
        return df.toDF(*self.schema.names).select(
            *map(_cast_to_declared_type, df.schema, self.schema)
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _cast_to_declared_type(given: StructField, declared: StructField) -> Column:
    """Cast a column to its declared type. An overflow fails the write regardless of ANSI mode."""
    column = col(declared.name)
    target_type = declared.dataType.simpleString()
    if given.dataType.simpleString() in (target_type, "void"):
        return column.cast(target_type)
    if not (
        isinstance(given.dataType, IntegralType)
        and isinstance(declared.dataType, IntegralType)
    ):
        raise ValueError(
            f"{declared.name} is {target_type}, but got {given.dataType.simpleString()}"
        )
    overflow_error = raise_error(
        f"a value of {declared.name} does not fit {target_type}"
    )
    return (
        when(fits_data_type(column, target_type), column.try_cast(target_type))
        .otherwise(overflow_error)
        .alias(declared.name)
    )
