"""deskpulse: help-desk ticket and SLA analytics as Spark DataFrame jobs.

Operators live in :mod:`deskpulse.operators` and take and return DataFrames.
Jobs that read a table folder and run a whole report or batch live in
:mod:`deskpulse.plans`. Readers and writers are in :mod:`deskpulse.sources`,
column-level building blocks in :mod:`deskpulse.functions` and the
continuous change application in :mod:`deskpulse.streaming`.
"""

__all__ = ["session", "schemas"]
