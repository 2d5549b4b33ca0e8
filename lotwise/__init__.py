"""Supply-chain analytics for a shrimp-processing plant, as Spark DataFrame jobs.

The library follows raw-material lots from purchase requests (indents) and goods
receipts through grading, soaking and packing. It computes the yield between
stages, fits and applies outlier bounds (IQR, MAD, z-score, isolation forest),
ranks suppliers with TOPSIS, builds nested per-lot reports and profiles tables.

Layout:

- ``lotwise.sources``: table schemas, loaders and sinks.
- ``lotwise.functions``: column expressions shared by the jobs.
- ``lotwise.operators``: generic operators (quantiles, bounds, scoring, TOPSIS,
  ranking, profiling, isolation forest) that work on any DataFrame.
- ``lotwise.plans``: the plant's queries, composed from the operators.
- ``lotwise.streaming``: the same scoring on a streaming DataFrame.
- ``lotwise.jobs``: one function per query, taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
