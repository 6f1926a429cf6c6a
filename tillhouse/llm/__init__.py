"""Text preprocessing for language-model training: extraction, filtering, deduplication and mixing.

Operators take and return DataFrames. Unless documented otherwise, a corpus has the columns `doc_id`
and `text`, null text is treated as empty, text is never truncated, and empty input produces empty
output. Extra columns never affect an operator, regardless of their names: reports omit them, and
filters pass them through unchanged.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
