"""storelens: retail analytics on Spark.

Bronze retail feeds (batch files, event streams and broker messages) are typed,
cleaned into silver tables, aggregated into gold marts, and fed to churn,
demand-forecast and recommendation models. Every operator is a function from
DataFrames to a DataFrame, so Catalyst sees whole plans and the same code runs
on a laptop or a cluster.
"""

__all__ = ["DEFAULT_AS_OF"]

import datetime as _dt

# Reporting date used when a caller gives none: the last day of the sample span.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)
