"""Dictionary encoding of long IDs as integers, for jobs that shuffle each ID many times."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.operators.frames import filter_not_null
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordered import add_row_numbers

_CODE_COLUMN = "_code"


@dataclass(frozen=True)
class Codes:
    """Integer codes for the non-null values of ``column``. Codes preserve sort order, so tie-breaking is unchanged."""

    column: str
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Codes":
        return cls(
            column,
            add_row_numbers(
                filter_not_null(df, column).select(column).distinct(),
                [column],
                _CODE_COLUMN,
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace values with their codes, dropping rows whose value has no code."""
        return (
            lookup_join(df, self.table, [self.column], "inner")
            .drop(self.column)
            .withColumnRenamed(_CODE_COLUMN, self.column)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their original values."""
        return lookup_join(
            df.withColumnRenamed(self.column, _CODE_COLUMN),
            self.table,
            [_CODE_COLUMN],
            "inner",
        ).drop(_CODE_COLUMN)
