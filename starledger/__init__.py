"""starledger: star-schema reporting and grouped statistics on Spark DataFrames.

Every job is a plain ``DataFrame -> DataFrame`` function (operators) or a
function of ``(spark, base_path)`` that reads the warehouse's raw tables and
runs one business question (plans).  Streaming jobs live in ``streaming``.
"""

__version__ = "0.1.0"
