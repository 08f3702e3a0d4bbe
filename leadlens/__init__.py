"""Funnel analytics for a dealer's lead system, built on Spark DataFrames.

The package reads the raw extracts of a lead system, profiles them with statistical
rules, models them into dimensions and facts at one declared grain each, and computes
filterable dashboard KPIs and derived readings over the one-row-per-lead mart.

Layout:
  functions/  column expressions (instants, rates, JSON helpers, exact percentiles)
  sources/    raw table schemas, readers, dataset storage and fidelity checks
  operators/  profiling, staging, timeline, attribution, lead mart, KPIs, readings
  plans/      the funnel model and the jobs that take (spark, folder)
  streaming/  incremental versions of the touch table, current stage and daily counts
"""

from leadlens.config import Settings

__all__ = ["Settings"]
