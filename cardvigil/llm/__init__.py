"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. It is pickled by value and shipped with each task,
so executors need only numpy, pyarrow, xxhash and pyahocorasick.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
