"""Statistics that scoring needs: exact interpolated quantiles, min and max.

Statistics are aggregated on the executors and come back as a handful of
numbers per group, which later steps use as literals ("stats join").  Groups
are few (one per source, or the whole table).

Exact quantiles take one path at every size: a sketch brackets the wanted rank
and only the rows inside the bracket are resolved exactly, as (value, count)
pairs, so heavy ties and hot groups stay cheap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy of a bracket (rank error <= n / accuracy).
BRACKET_ACCURACY = 100_000


@dataclass(frozen=True)
class QuantileSpec:
    name: str
    column: str
    prob: float


def _group_key(row, by):
    return row[by] if by else None


def group_values(df: DataFrame, aggs: dict, by: str | None = None) -> dict:
    """Run one aggregation per group and return {group: {name: value}}."""
    grouped = df.groupBy(by) if by else df.groupBy()
    cols = [expr.alias(name) for name, expr in aggs.items()]
    rows = grouped.agg(*cols).collect()
    out = {}
    for r in rows:
        out[_group_key(r, by)] = {name: r[name] for name in aggs}
    return out


def exact_quantiles(df: DataFrame, specs: list[QuantileSpec], by: str | None = None, counts: dict | None = None,
                    accuracy: int = BRACKET_ACCURACY) -> dict:
    """Exact quantiles with linear interpolation, NULLs skipped.

    Returns {group: {spec.name: value or None}}.  A group with no non-NULL value
    gives None.  ``counts`` ({group: {"n_<name>": non-NULL count}}) may be
    passed when an earlier aggregation already produced them, saving a pass.

    A sketch brackets each wanted rank; the rows below a bracket are counted,
    and those inside it resolved as (value, count) pairs, all specs at once.  A
    bracket that misses its rank is tried again with a wider margin.
    """
    if not specs:
        return {}
    if counts is None:
        counts = group_values(df, {f"n_{s.name}": F.count(s.column) for s in specs}, by)
    out = {g: {s.name: None for s in specs} for g in counts}
    # Wanted: per group and quantile, the 0-based rank with its fraction.
    wanted = {(g, s.name): (v[f"n_{s.name}"] - 1) * s.prob for g, v in counts.items() for s in specs if v[f"n_{s.name}"]}
    margin = 2.0 / accuracy
    while wanted:
        left = [s for s in specs if any(name == s.name for _, name in wanted)]
        found = _between_brackets(df, left, by, margin, accuracy)
        for (g, name), rank in list(wanted.items()):
            ends = [next((v for v, first, last in found.get((g, name), ()) if first <= k < last), None)
                    for k in (math.floor(rank), math.ceil(rank))]
            if None not in ends:
                out[g][name] = ends[0] + (rank - math.floor(rank)) * (ends[1] - ends[0])
                del wanted[g, name]
        margin *= 8
    return out


def _between_brackets(df: DataFrame, specs: list[QuantileSpec], by: str | None, margin: float, accuracy: int) -> dict:
    """{(group, spec name): [(value, first rank, rank after the last)]} for values near each quantile."""
    ends = group_values(df, {s.name: F.percentile_approx(
        F.col(s.column), F.array(F.lit(max(s.prob - margin, 0.0)), F.lit(min(s.prob + margin, 1.0))), accuracy)
        for s in specs}, by)
    low, high = ({s.name: _lookup(by, {g: v[s.name] and v[s.name][k] for g, v in ends.items()}, "double") for s in specs}
                 for k in (0, 1))
    below = group_values(df, {s.name: F.count_if(F.col(s.column) < low[s.name]) for s in specs}, by)
    key = F.col(by) if by else F.lit(None).cast("string")
    near = df.select(key.alias("g"), F.explode(F.array(*[F.when(
        F.col(s.column).between(low[s.name], high[s.name]),
        F.struct(F.lit(s.name).alias("name"), F.col(s.column).cast("double").alias("v"))) for s in specs])).alias("x"))
    rows = near.where("x is not null").groupBy("g", "x.name", "x.v").count()
    found: dict = {}
    for r in rows.orderBy("g", "name", "v").toLocalIterator():  # a share of 4 / accuracy of the rows, ties once
        ranks = found.setdefault((r.g, r.name), [])
        first = ranks[-1][2] if ranks else below[r.g][r.name]
        ranks.append((r.v, first, first + r["count"]))
    return found


def _lookup(by: str | None, mapping: dict, dtype: str) -> Column:
    """A per-group literal: CASE on the group column, or a plain literal."""
    if not by:
        return F.lit(mapping.get(None)).cast(dtype)
    expr = None
    for g, v in mapping.items():
        cond = F.col(by).isNull() if g is None else (F.col(by) == F.lit(g))
        expr = F.when(cond, F.lit(v).cast(dtype)) if expr is None else expr.when(cond, F.lit(v).cast(dtype))
    return expr if expr is not None else F.lit(None).cast(dtype)


def stat_literal(by: str | None, stats: dict, name: str, dtype: str = "double") -> Column:
    """Column holding ``stats[group][name]`` for each row's group."""
    return _lookup(by, {g: vals.get(name) for g, vals in stats.items()}, dtype)


def min_max_norm(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); 0.5 on every row for a constant or all-NULL column."""
    return F.when(hi.isNull() | (hi == lo), F.lit(0.5)).otherwise((x - lo) / (hi - lo))
