"""Tables for the five dashboard pages, precomputed for every combination of the year and trend slicers.

Every table starts with `year_slicer` and `trend_slicer`. The front end filters on these two columns
and renders the rows without re-aggregating, because distinct counts and ratios are non-additive. All
slicer combinations are computed together from a few pre-aggregated sales tables.
"""
