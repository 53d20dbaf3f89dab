"""repcube: representation statistics of a knowledge base on Spark.

Counts entities by a bias attribute across single- and multi-valued
dimensions and named populations, keeps cells above a threshold, records how
many entities stand behind each breakdown, rolls values up a hierarchy, and
stores the results as snapshot-versioned tables that can be looked up,
labelled and exported.
"""

__all__ = ["model"]
