"""Projections, filters, transforms and the catalogue cleaning chain.

Everything here is a narrow transformation: no shuffle, filters and
projections fuse into the scan and reach Parquet as pushed filters.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions.names import clean_names
from statframe.functions.rules import DEFAULT_LABEL, NULL_LABEL, Rule, label_by_rules

log = logging.getLogger(__name__)

_FLOATING = (T.DoubleType, T.FloatType)


def _field(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def is_numeric(df: DataFrame, name: str) -> bool:
    f = _field(df, name)
    return f is not None and isinstance(f.dataType, T.NumericType)


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns: the catalogue's notion of missing."""
    c = F.col(name)
    f = _field(df, name)
    if f is not None and isinstance(f.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def select_columns(df: DataFrame, variables: list[str] | None) -> DataFrame:
    """Keep the named columns in request order; unknown names are ignored.

    If none of the names exist (or none are given) every column stays.
    """
    if not variables:
        return df
    cols = set(df.columns)
    keep = [v for v in variables if v in cols]
    return df.select(*[F.col(f"`{k}`") for k in keep]) if keep else df


def select_numeric(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Keep integer and floating columns, in table order."""
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    return df.select(*[F.col(f"`{k}`") for k in keep])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def rename_clean(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Snake-case column names; returns the frame and the map of changed names."""
    new = clean_names(df.columns)
    changes = {o: n for o, n in zip(df.columns, new) if o != n}
    return (df.toDF(*new) if changes else df), changes


def filter_expr(df: DataFrame, predicate: str | Column | None) -> DataFrame:
    """Keep rows where a predicate is true; false and unknown drop.

    A string predicate is Spark SQL (not R syntax: ``&`` is bitwise and ``^``
    is XOR there).  An empty predicate keeps every row.
    """
    if predicate is None or (isinstance(predicate, str) and not predicate.strip()):
        return df
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(F.coalesce(cond, F.lit(False)))


def drop_missing(df: DataFrame, na_cols: list[str]) -> DataFrame:
    """Drop rows missing (null or NaN) any listed column; unknown names are ignored."""
    known = [c for c in na_cols if c in df.columns]
    if not known:
        return df
    cond = None
    for c in known:
        m = missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.filter(~cond)


def drop_zeros(df: DataFrame, zero_cols: list[str]) -> DataFrame:
    """Drop rows where a listed numeric column is 0, null or NaN.

    Text and unknown columns are skipped; negative values stay.
    """
    known = [c for c in zero_cols if is_numeric(df, c)]
    for c in known:
        df = df.filter(~missing(df, c) & (F.col(c) != 0))
    return df


def filter_range(df: DataFrame, col: str, min_val=None, max_val=None) -> DataFrame:
    """Inclusive range on a numeric column; missing values drop.

    With only one bound given, that bound alone applies.
    """
    if min_val is None and max_val is None:
        return df
    cond = ~missing(df, col)
    if min_val is not None:
        cond = cond & (F.col(col) >= F.lit(min_val))
    if max_val is not None:
        cond = cond & (F.col(col) <= F.lit(max_val))
    return df.filter(cond)


def filter_finite(df: DataFrame, col: str) -> DataFrame:
    """Drop null, NaN and infinite values of one column."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))


def value_filter_condition(df: DataFrame, col: str, value, keep: bool = True) -> Column:
    """Equality (or inequality) against a value cast to the column's type; null never passes."""
    f = _field(df, col)
    if f is None:
        raise ValueError(f"unknown column: {col}")
    c = F.col(f"`{col}`")
    if isinstance(f.dataType, T.NumericType):
        # Compare as numbers: "1.0" equals 1 in an integer column.
        num = float(value)
        if num.is_integer() and not isinstance(f.dataType, _FLOATING):
            lit = F.lit(int(num))
        else:
            lit = F.lit(num)
            c = c.cast("double")
    else:
        lit = F.lit(value).cast(f.dataType)
    cond = (c == lit) if keep else (c != lit)
    return c.isNotNull() & F.coalesce(cond, F.lit(False))


def filter_value(df: DataFrame, col: str, value, keep: bool = True) -> DataFrame:
    """Keep (or discard) rows equal to one value; rows with a null key always drop."""
    return df.filter(value_filter_condition(df, col, value, keep))


def filter_value_counts(df: DataFrame, col: str, value, keep: bool = True) -> DataFrame:
    """Row counts before and after :func:`filter_value`, in one aggregate pass."""
    cond = value_filter_condition(df, col, value, keep)
    return df.agg(F.count(F.lit(1)).alias("rows_before"),
                  F.count_if(cond).alias("rows_after"))


_TRANSFORMS = {
    "log10": lambda x: F.when(x > 0, F.log10(x)).when(x == 0, F.lit(float("-inf")))
    .when(x < 0, F.lit(float("nan"))).otherwise(x),
    "log": lambda x: F.when(x > 0, F.log(x)).when(x == 0, F.lit(float("-inf")))
    .when(x < 0, F.lit(float("nan"))).otherwise(x),
    "sqrt": lambda x: F.when(x >= 0, F.sqrt(x)).when(x < 0, F.lit(float("nan"))).otherwise(x),
}


def transform_column(x: Column, method: str = "log10", add_constant: float = 0.0) -> Column:
    """f(x + constant) with IEEE results: log(0) = -inf, log or sqrt of a negative = NaN."""
    if method not in _TRANSFORMS:
        raise ValueError(f"unsupported transform {method!r}; use log10, log or sqrt")
    shifted = x.cast("double") + F.lit(float(add_constant)) if add_constant else x.cast("double")
    return _TRANSFORMS[method](shifted)


def transform_variable(df: DataFrame, variables: list[str], method: str = "log10",
                       add_constant: float = 0.0) -> DataFrame:
    """Append ``<clean name>_<method>`` for each numeric variable.

    Unknown or non-numeric variables are skipped with a warning.
    """
    if method not in _TRANSFORMS:
        raise ValueError(f"unsupported transform {method!r}; use log10, log or sqrt")
    new_cols = {}
    for v in variables:
        if not is_numeric(df, v):
            log.warning("transform_variable: skipping %s (unknown or not numeric)", v)
            continue
        name = f"{clean_names([v])[0]}_{method}"
        new_cols[name] = transform_column(F.col(f"`{v}`"), method, add_constant)
    return df.withColumns(new_cols) if new_cols else df


def classify(df: DataFrame, col: str, rules: list[Rule], out_col: str = "scientific_type",
             default: str = DEFAULT_LABEL, null_label: str = NULL_LABEL) -> DataFrame:
    return df.withColumn(out_col, label_by_rules(F.col(col), rules, default, null_label))


@dataclass
class CleanSpec:
    """Arguments of the catalogue cleaning chain."""

    clean_colnames: bool = True
    na_cols: list[str] = field(default_factory=list)
    zero_cols: list[str] = field(default_factory=list)
    filter_col: str | None = None
    min_val: float | None = None
    max_val: float | None = None


@dataclass
class Cleaned:
    """A lazily cleaned frame plus what is needed to report on it."""

    df: DataFrame
    source: DataFrame
    column_map: dict[str, str]

    def report(self) -> dict:
        """Rows removed, final shape and renamed columns (two count jobs)."""
        before = self.source.count()
        after = self.df.count()
        return {"rows_removed": before - after,
                "final_shape": [after, len(self.df.columns)],
                "column_map": dict(self.column_map)}


def removal_report(df: DataFrame, spec: CleanSpec,
                   names: tuple[str, str, str] = ("missing", "zero", "out_of_range")) -> DataFrame:
    """How many rows each rule of :func:`clean_data` removes from ``df``, from one pass over them.

    One row per rule, called ``names``, and a last one, ``total``: rule,
    ``n_removed`` and ``n_left``, the rows that remain after it.  A row counts
    under the first rule that removes it.
    """
    if spec.clean_colnames:
        df, _ = rename_clean(df)

    def any_of(conditions: list[Column]) -> Column:
        return reduce(Column.__or__, conditions, F.lit(False))

    outside = [missing(df, spec.filter_col)] if spec.filter_col and (spec.min_val, spec.max_val) != (None, None) else []
    if outside and spec.min_val is not None:
        outside.append(F.col(spec.filter_col) < F.lit(spec.min_val))
    if outside and spec.max_val is not None:
        outside.append(F.col(spec.filter_col) > F.lit(spec.max_val))
    zeros = [c for c in spec.zero_cols if is_numeric(df, c)]
    rules = [any_of([missing(df, c) for c in spec.na_cols if c in df.columns]),
             any_of([missing(df, c) | (F.col(c) == 0) for c in zeros]), any_of(outside)]
    first = F.coalesce(*[F.when(rule, i) for i, rule in enumerate(rules)], F.lit(len(rules)))
    counts = df.select(first.alias("first")).agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("first") == i).alias(f"r{i}") for i in range(len(rules))])
    removed, rows = F.lit(0), []
    for i, name in enumerate(names):
        removed = removed + F.col(f"r{i}")
        rows.append(F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("n_removed"), (F.col("n") - removed).alias("n_left")))
    rows.append(F.struct(F.lit("total").alias("rule"), removed.alias("n_removed"), (F.col("n") - removed).alias("n_left")))
    return counts.select(F.inline(F.array(*rows)))


def clean_data(df: DataFrame, spec: CleanSpec, rules: list[Rule] | None = None,
               class_col: str = "recclass", type_col: str = "scientific_type") -> Cleaned:
    """Rename, classify, then drop missing, zero and out-of-range rows.

    Classification happens before any row is filtered, as the report counts
    refer to the renamed and labelled table.  One narrow stage, no shuffle.
    """
    source = df
    column_map: dict[str, str] = {}
    if spec.clean_colnames:
        df, column_map = rename_clean(df)
    if rules is not None and class_col in df.columns:
        df = classify(df, class_col, rules, type_col)
    df = drop_missing(df, spec.na_cols)
    df = drop_zeros(df, spec.zero_cols)
    if spec.filter_col:
        df = filter_range(df, spec.filter_col, spec.min_val, spec.max_val)
    return Cleaned(df, source, column_map)
