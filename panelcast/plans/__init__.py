"""Ready-to-run jobs.

Each job takes ``(spark, folder)`` where ``folder`` holds the landed tables
as Parquet, and returns a DataFrame.  Jobs that publish a table write it
under the session's shared job folder (see :mod:`panelcast.session`) and
return the table as read back.
"""
