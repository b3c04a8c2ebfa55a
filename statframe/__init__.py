"""statframe: statistical analytics over large catalogue tables, built on Spark SQL.

Operators take and return DataFrames.  Row-sized work stays on the cluster;
only bounded summaries (group moments, cut points, feature-sized matrices)
ever reach the Spark driver.
"""

__version__ = "0.1.0"
