"""Keeping an input's own columns apart from those an operator adds on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *wanted: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its columns renamed by position, and the new names of the wanted ones.

    No name that the caller's table may have can then clash with an operator's own.
    """
    names = [f"_in{i}" for i in range(len(df.columns))]
    return df.toDF(*names), [names[df.columns.index(w)] for w in wanted]


def as_given(df: DataFrame, *added: str) -> list[Column]:
    """The columns that ``set_aside`` renamed, under the names they have in ``df``.

    Those named like one of the ``added`` columns are left out: the operator's result replaces them.
    """
    taken = {name.lower() for name in added}
    return [F.col(f"_in{i}").alias(name) for i, name in enumerate(df.columns) if name.lower() not in taken]
