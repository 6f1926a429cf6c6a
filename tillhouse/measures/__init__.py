"""Named measures over the dimensional model, grouped and filtered by any dimension columns."""

from tillhouse.measures.library import MEASURES, Measure, sales_measure
from tillhouse.measures.slicing import slice_measures

__all__ = ["MEASURES", "Measure", "sales_measure", "slice_measures"]
