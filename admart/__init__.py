"""admart: cross-platform paid-advertising marts and reports on Spark.

Daily exports from three ad platforms are conformed to one schema, stacked
into a fact table (the mart) with row-level KPIs, and published as three
reports: ad group by day, campaign lifetime, and platform by day with rolling
means and week- and month-over-month changes.  Dashboard queries, data tests,
incremental and streaming maintenance jobs build on the same operators.

Every operator is a lazy ``DataFrame -> DataFrame`` function made of native
Spark expressions; only the jobs in :mod:`admart.plans` and
:mod:`admart.streaming` run actions or write tables.
"""

__version__ = "0.1.0"
