"""hedonic: review, social-post, network and map analytics as Spark jobs.

Operators are functions from DataFrames to DataFrames; the named jobs in
``hedonic.plans`` bind them to the input tables of a data folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
