"""armada: experiment analytics on Spark.

Turns experiment documents, assignment logs and product events into
retention, engagement and revenue metrics per experiment arm, compares each
treatment with its control (frequentist and Bayesian), and profiles and
clusters tagged content items.  Every operator is a function from DataFrames
to a DataFrame; reading and writing happen at the edges (``armada.sources``
and ``armada.sinks``).
"""

from armada.study import Study

__all__ = ["Study"]
