"""bourse: market prices, trades and headlines as Spark DataFrame jobs.

Every public job is a lazy ``DataFrame -> DataFrame`` (or ``(spark, root) ->
DataFrame``) function.  Nothing is collected to the driver except small,
bounded lists (symbols of a parameter, fitted coefficients).
"""

__all__ = ["session"]
