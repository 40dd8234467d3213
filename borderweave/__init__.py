"""Boundary reconciliation of village polygons on Spark.

Geometry is held as tables of ring segments carrying a linear measure, so every
step of the work (noding, topology, splitting, matching, labelling, repair) is
expressed as DataFrame joins, aggregations and windows that Spark plans and
distributes.  See the README for the stages and how to run them.
"""

from borderweave.sources.tables import Inputs, read_inputs

__all__ = ["Inputs", "read_inputs"]
