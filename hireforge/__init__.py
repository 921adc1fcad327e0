"""A bronze, silver and gold warehouse for hiring feeds, built on Spark DataFrames."""

__version__ = "0.1.0"
