"""Ordered regular-expression rules that turn a free-text class into a label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels used when no rule matches and when the class is missing.
DEFAULT_LABEL = "Stony (Other/Ungrouped)"
NULL_LABEL = "Unknown"


@dataclass(frozen=True)
class Rule:
    label: str
    patterns: tuple[str, ...]
    excludes: tuple[str, ...] = ()


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Collect a rule table (rule_order, scientific_type, patterns, excludes).

    A rule set is configuration: a handful of rows that does not grow with the
    data, so it is read once on the driver and compiled into one expression.
    """
    rows = rules_df.orderBy("rule_order").collect()
    return [Rule(r["scientific_type"], tuple(r["patterns"] or ()), tuple(r["excludes"] or ()))
            for r in rows]


def _any_of(patterns: tuple[str, ...]) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


def label_by_rules(col: Column, rules: list[Rule], default: str = DEFAULT_LABEL,
                   null_label: str = NULL_LABEL) -> Column:
    """First matching rule wins; matching is on the upper-cased, untrimmed text.

    Patterns are unanchored unless they contain ^ or $.  An empty exclude list
    excludes nothing (an empty regex would match everything, so it is skipped).
    """
    u = F.upper(col)
    expr = F.when(col.isNull(), F.lit(null_label))
    for r in rules:
        if not r.patterns:
            continue
        cond = u.rlike(_any_of(r.patterns))
        if r.excludes:
            cond = cond & ~u.rlike(_any_of(r.excludes))
        expr = expr.when(cond, F.lit(r.label))
    return expr.otherwise(F.lit(default))
