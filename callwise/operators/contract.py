"""The column contract of the call table and the predicates derived from it.

The contract is a fixed, small table (one row per contract column).  It is read
once per job into a :class:`Contract` value from which column predicates are
generated, so every check runs as a plain Spark expression on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise import schema

# Spark type names that satisfy a declared 'integer' column.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Largest contract accepted from a table; the contract describes columns, not data.
MAX_CONTRACT_ROWS = 10_000


@dataclass(frozen=True)
class ColumnRule:
    name: str
    dtype: str
    nullable: bool = False
    min_value: int | None = None
    max_value: int | None = None
    allowed_values: tuple[str, ...] | None = None
    required: bool = True
    is_target: bool = False


@dataclass(frozen=True)
class Contract:
    columns: tuple[ColumnRule, ...]
    min_rows: int = schema.MIN_ROWS
    max_rows: int = schema.MAX_ROWS
    names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "names", tuple(c.name for c in self.columns))

    def rule(self, name: str) -> ColumnRule:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def integer_columns(self) -> list[ColumnRule]:
        return [c for c in self.columns if c.dtype == "integer"]

    @property
    def string_columns(self) -> list[ColumnRule]:
        return [c for c in self.columns if c.dtype == "string"]


def contract_from_table(contract_df: DataFrame, min_rows: int = schema.MIN_ROWS,
                        max_rows: int = schema.MAX_ROWS) -> Contract:
    """Read the contract table (one row per column) into a :class:`Contract`."""
    rows = contract_df.limit(MAX_CONTRACT_ROWS + 1).collect()
    if len(rows) > MAX_CONTRACT_ROWS:
        raise ValueError("contract table is too large to be a column contract")
    order = {name: i for i, name in enumerate(schema.CONTRACT_COLUMNS)}
    rows = sorted(rows, key=lambda r: (order.get(r["column_name"], len(order)), r["column_name"]))
    rules = tuple(
        ColumnRule(
            name=r["column_name"],
            dtype=r["dtype"],
            nullable=bool(r["nullable"]),
            min_value=r["min_value"],
            max_value=r["max_value"],
            allowed_values=tuple(r["allowed_values"]) if r["allowed_values"] is not None else None,
            required=bool(r["required"]),
            is_target=bool(r["is_target"]),
        )
        for r in rows
    )
    return Contract(rules, min_rows, max_rows)


def in_range(rule: ColumnRule, c: Column) -> Column:
    """True when a non-null value lies within the rule's bounds (missing bounds pass)."""
    conds = []
    if rule.min_value is not None:
        conds.append(c >= F.lit(rule.min_value))
    if rule.max_value is not None:
        conds.append(c <= F.lit(rule.max_value))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def in_domain(rule: ColumnRule, c: Column) -> Column:
    """True when the value is exactly one of the allowed values (null is never allowed)."""
    if rule.allowed_values is None:
        return F.lit(True)
    return F.coalesce(c.isin(list(rule.allowed_values)), F.lit(False))


def clean_row(contract: Contract, columns: list[str] | None = None) -> Column:
    """Predicate of a row that meets the contract on the given columns: no nulls,
    integers within bounds and strings exactly in their allowed values."""
    names = columns or list(contract.names)
    conds = []
    for name in names:
        rule = contract.rule(name)
        c = F.col(f"`{name}`")
        conds.append(c.isNotNull())
        if rule.dtype == "integer":
            conds.append(in_range(rule, c))
        elif rule.dtype == "string":
            conds.append(in_domain(rule, c))
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))
