"""Table specifications: schema, primary key, required columns and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Constraints are checked by audits and loads, not assumed.

    Attributes:
        name: The table name, also used as its directory name when written.
        columns: SQL type by column name, in table order.
        key: Primary key columns.
        required: Columns that should not be null.
        links: Parent table by foreign key column; the parent's key has the same column name.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    links: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        undeclared_columns = {*self.key, *self.required, *self.links} - set(
            self.columns
        )
        if undeclared_columns:
            raise ValueError(
                f"{self.name} has rules for undeclared columns: {sorted(undeclared_columns)}"
            )

    def ddl(self, column_order: Sequence[str] | None = None) -> str:
        """Return the schema as a DDL string, in ``column_order`` if given, else in table order."""
        return ", ".join(
            f"{name} {self.columns[name]}" for name in column_order or self.columns
        )


def index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    """Index specs by table name, preserving their order."""
    return {spec.name: spec for spec in specs}
