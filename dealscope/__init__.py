"""dealscope: sales-pipeline analytics as composable PySpark DataFrame functions.

The package turns four star-schema tables (accounts, programs, sales reps and
deals), a change feed of deal edits, raw weekly CSV exports and monthly targets
into revenue, funnel, win-rate, growth, acquisition/churn and period-over-period
KPIs.  Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole job and the same code runs on a laptop or a cluster.
"""

from dealscope.model import SalesModel, load_model

__all__ = ["SalesModel", "load_model"]
