"""panelcast: clean, integrate and forecast keyed panels with PySpark.

The library turns landed workforce, population and case-report files into a
``(year, region, profession)`` analytical panel, fits a pooled regression,
forecasts every series with the backtested best of a linear, quadratic or
Holt model, validates the outputs and serves the reporting views.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and plan
the shuffles.  ``panelcast.plans`` holds ready-to-run jobs that read the landed
tables from a folder and return a result DataFrame.
"""

__version__ = "0.1.0"
