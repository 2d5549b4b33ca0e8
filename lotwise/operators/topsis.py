"""TOPSIS: rank alternatives by closeness to an ideal on weighted criteria.

For criteria ``c`` with impact ``+`` (higher is better) or ``-`` and weight
``w`` (weights scaled to sum to 1, all 0 when they sum to 0):

- missing values are replaced by the criterion's mean over all rows;
- ``v = x / sqrt(sum x^2) * w``; a criterion with no values, or whose squares
  sum to 0, contributes 0;
- the ideal best is the max ``v`` for ``+`` and the min for ``-``, the ideal
  worst the reverse; ``d_best`` and ``d_worst`` are Euclidean distances;
- ``relative_closeness = d_worst / (d_best + d_worst)``, 0 when both are 0.

One aggregation gives every criterion's count, sum, sum of squares, min and
max; the imputed norms and ideals follow from those few numbers, which enter
the plan as literals. Scoring is then one projection; no row leaves its
partition except for the tied-rank step (``lotwise.operators.ranking``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ranking import average_rank


@dataclass(frozen=True)
class Criterion:
    name: str
    impact: str  # "+" higher is better; anything else lower is better
    weight: float = 1.0


def scaled_weights(criteria: Sequence[Criterion]) -> list[float]:
    total = sum(c.weight for c in criteria)
    return [c.weight / total if total else 0.0 for c in criteria]


def closeness(df: DataFrame, criteria: Sequence[Criterion],
              out: str = "relative_closeness") -> DataFrame:
    """Adds the TOPSIS relative closeness of each row; other columns unchanged."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(criteria):
        x = F.col(f"`{c.name}`").cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.sum(x).alias(f"_s{i}"),
                 F.sum(x * x).alias(f"_q{i}"), F.max(x).alias(f"_hi{i}"),
                 F.min(x).alias(f"_lo{i}")]
    stats = df.agg(*aggs).first()
    n = stats["_n"]
    weights = scaled_weights(criteria)

    best_sq, worst_sq = [], []
    for i, c in enumerate(criteria):
        cnt = stats[f"_c{i}"]
        x = F.col(f"`{c.name}`").cast("double")
        if not cnt:
            continue
        mean = stats[f"_s{i}"] / cnt
        sumsq = stats[f"_q{i}"] + (n - cnt) * mean * mean
        norm = math.sqrt(sumsq) if sumsq > 0 else 0.0
        if norm == 0.0:
            continue
        hi, lo = stats[f"_hi{i}"], stats[f"_lo{i}"]
        if cnt < n:
            hi, lo = max(hi, mean), min(lo, mean)
        w = weights[i]
        v = F.coalesce(x, F.lit(mean)) / F.lit(norm) * F.lit(w)
        v_hi = F.lit(hi) / F.lit(norm) * F.lit(w)
        v_lo = F.lit(lo) / F.lit(norm) * F.lit(w)
        best, worst = (v_hi, v_lo) if c.impact == "+" else (v_lo, v_hi)
        best_sq.append(F.pow(v - best, 2))
        worst_sq.append(F.pow(v - worst, 2))

    def _dist(terms: list[Column]) -> Column:
        if not terms:
            return F.lit(0.0)
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return F.sqrt(total)

    d_best, d_worst = _dist(best_sq), _dist(worst_sq)
    score = F.when((d_best + d_worst) == 0, F.lit(0.0)).otherwise(d_worst / (d_best + d_worst))
    return df.withColumn(out, score)


def rank_topsis(df: DataFrame, criteria: Sequence[Criterion], out: str = "rank",
                closeness_col: str = "relative_closeness", scale: int = 12) -> DataFrame:
    """Closeness plus its descending rank, ties sharing the mean position.

    The decision matrix (one row per alternative) is read three times: for
    the criteria statistics, the rank boundaries and the result. It is
    checkpointed to the session's checkpoint folder first, so the joins and
    aggregations that built it run once.
    """
    from lotwise.session import work_dir

    work_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    scored = closeness(df, criteria, closeness_col)
    return average_rank(scored, closeness_col, out=out, descending=True, scale=scale)
