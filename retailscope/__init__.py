"""retailscope: customer-behaviour analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that works on
bounded tables and on Structured Streaming input alike.  Jobs in
:mod:`retailscope.plans` wire operators to a directory of Parquet tables.
"""

__version__ = "0.1.0"
