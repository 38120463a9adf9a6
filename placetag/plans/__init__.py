"""Jobs and reports, grouped by audience and purpose.

Functions that take ``(spark, sf_dir)`` are *queries*: they read the study tables in the folder ``sf_dir``
and write any output to a new work folder. Jobs in the same modules take explicit paths or DataFrames.
A ``.sql`` file named after a query independently specifies its expected result; see `placetag.sql_specs`.
"""
