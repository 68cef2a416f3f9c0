"""Flight-snapshot analytics on Spark.

The package reads landed snapshots of live air traffic, cleans them, places each
aircraft in a geographic zone and derives airline, route, fleet and data-quality
indicators. Every transformation is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own operators; input and output paths are always arguments.
"""

__all__ = ["schema"]
