"""Threshold rules, anomaly counts and first-match classification."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


@dataclass(frozen=True)
class Rule:
    """A signal breaks the rule when ``signal <op> limit`` holds; a NULL signal gives NULL."""

    name: str
    column: str
    op: str
    limit: float

    def __post_init__(self) -> None:
        if self.op not in _OPS:
            raise ValueError(f"unsupported comparison {self.op!r}; use one of {sorted(_OPS)}")

    @property
    def flag(self) -> str:
        return f"{self.name}_anomaly"

    def broken(self, col: Column | None = None) -> Column:
        target = F.col(self.column) if col is None else col
        return _OPS[self.op](target, F.lit(float(self.limit)))


def rule_flags(rules: Iterable[Rule]) -> dict[str, Column]:
    """One nullable boolean column per rule, named ``<rule>_anomaly``."""
    return {r.flag: r.broken() for r in rules}


def anomaly_count(flags: Sequence[str]) -> Column:
    """Number of broken rules; NULL when any flag is NULL (never treated as 0)."""
    return reduce(lambda a, b: a + b, [F.col(f).cast("long") for f in flags])


def rule_reasons(rules: Sequence[Rule]) -> Column:
    """Names of the broken rules, in rule order; NULL flags contribute nothing."""
    return F.filter(
        F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def classify(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching case wins; a NULL condition does not match."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
