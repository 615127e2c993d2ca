"""Models of machines and processes.

Spark aggregates the readings into sufficient statistics. Only these few values per model are
collected to the driver for solving, and per-machine models are fitted entirely in Spark.
"""
