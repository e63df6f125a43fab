"""loglens: log ingestion, search, histograms and retention as Spark jobs.

The library works on two stored tables -- raw logs and per-minute counts --
and on raw JSON request bodies. Every operator is a function from DataFrames
to DataFrames built from Spark SQL expressions, so Catalyst plans, prunes and
pushes down the work; only the table store and the streaming job touch files.
"""

from loglens.session import prepare_session

__all__ = ["prepare_session"]
