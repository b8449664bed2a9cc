"""Restaurant and delivery analytics on Apache Spark.

Raw till and courier-app tables go in, cleaned tables and business answers come out.
Every analytic is a function from DataFrames to a DataFrame built only from Spark's
built-in operators, so Catalyst plans the joins, aggregations and windows.
"""

__version__ = "0.1.0"
