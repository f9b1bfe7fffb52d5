"""Exact geospatial searches, implemented as equi-joins on grid cells.

The public operators take rows with a unique id and a ``point`` column (see
:func:`blotter.operators.records.with_valid_point`). None of them cross-joins a whole group or loads
one into a single task: duplicate points are merged first, and dense clusters are handled through
their bounding boxes.
"""
