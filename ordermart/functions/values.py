"""Column expressions for categorising values and expanding them into rows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Bands:
    """Labelled ranges for binning a numeric column.

    ``up_to`` maps each label to its inclusive upper bound, in ascending order. Larger values get the ``top`` label.
    Nulls get the ``missing`` label if it is set, and ``top`` otherwise.
    """

    up_to: Mapping[str, float]
    top: str
    missing: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.up_to, self.top)

    def label(self, column: ColumnOrName) -> Column:
        column = as_column(column)
        label_expr = F.when(column.isNull(), self.missing or self.top)
        for name, upper_bound in self.up_to.items():
            label_expr = label_expr.when(column <= upper_bound, name)
        return label_expr.otherwise(self.top)


def is_null_or_not_in(column: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Return true where the value is not in ``allowed``. Unlike SQL ``NOT IN``, this is also true for null."""
    return ~F.coalesce(as_column(column).isin(*allowed), F.lit(False))


def count_if(condition: Column, weight: ColumnOrName) -> Column:
    """Sum ``weight`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(weight))), F.lit(0))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per mapping. Values may be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
