"""Operators that prepare a corpus of documents for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Spark partitions, shuffles and joins
it; each task processes texts in batches of a few megabytes, as NumPy and Arrow arrays. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
