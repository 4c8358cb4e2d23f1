"""launchlift: measure how much activity a program launch added, on Spark.

The package turns raw ride, enterprise, tag, user and organisation tables into
a labelled ride table, weekly activation series, a counterfactual forecast of
treated activations and a weekly incrementality report.  Every step is a plain
function from DataFrames to DataFrames, so Catalyst plans the whole chain.
"""

from launchlift.config import LaunchConfig

__all__ = ["LaunchConfig"]
