"""issuelake: issue-tracker analytics on Spark.

Landed issue JSON becomes typed issue, value, change and history tables; the
tables are kept current by repeatable incremental loads (batch or Structured
Streaming); and dashboard questions about the present or any past day are
answered as DataFrame jobs.  Every operator is a function from DataFrames to
DataFrames written with Spark's built-in expressions.
"""

__version__ = "0.1.0"
