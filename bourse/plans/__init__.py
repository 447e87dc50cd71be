"""Jobs that compose the operators over a folder of landed tables.

Each job takes ``(spark, root)`` (plus keyword parameters) and returns a lazy
DataFrame; writing it is up to the caller or the medallion run.
"""
