"""Helpers for building column expressions and adding them to DataFrames."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: object) -> Column:
    """Build a struct from named fields. Non-Column values are treated as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that uses it, even inside an array
    lambda, where it would run once per element. Wrapping it in a generator prevents this.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(named_struct(**columns))))


def unpivot(
    rows: DataFrame, label_col: str, value_col: str, exprs: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Expand each row into one row per ``exprs`` entry, with the key in ``label_col`` and value in ``value_col``."""
    # Spark eliminates common subexpressions within a projection, but not within a generator.
    temp_cols = {
        f"_member_{i}": as_column(expr) for i, expr in enumerate(exprs.values())
    }
    pairs = (
        named_struct(**{label_col: name, value_col: col(temp_col)})
        for name, temp_col in zip(exprs, temp_cols)
    )
    id_cols = [name for name in rows.columns if name not in (label_col, value_col)]
    return rows.withColumns(temp_cols).select(*id_cols, inline(array(*pairs)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys``, treating NULL keys as equal, as ``groupBy`` does."""
    if not keys:
        raise ValueError("this operation needs at least one key column")
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
