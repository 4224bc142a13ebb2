"""Flattening nested records into columns named by path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: list[str]) -> list[tuple[list[str], bool]]:
    out = []
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, path))
        else:
            out.append((path, len(prefix) > 0))
    return out


def _ref(path: list[str]) -> Column:
    column = F.col(f"`{path[0]}`")
    for name in path[1:]:
        column = column.getField(name)
    return column


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every object, at any depth, becomes one column per leaf named by its path.

    Lists stay whole and the row count is unchanged. Top-level scalars keep
    their names and come first, then the flattened leaves. Names that would
    collide (case-insensitively, as Spark resolves them) are an error.
    """
    leaves = _leaves(df.schema, [])
    top = [(p, n) for p, n in leaves if not n]
    nested = [(p, n) for p, n in leaves if n]
    names = [sep.join(p) for p, _ in top + nested]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        clashes = sorted({n for n in names if lowered.count(n.lower()) > 1})
        raise ValueError(f"flattened column names collide: {clashes}")
    return df.select(*[_ref(p).alias(name) for (p, _), name in zip(top + nested, names)])


def rename_if_present(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` when present; nothing happens when absent."""
    return df.withColumnRenamed(old, new) if old in df.columns else df
