"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns are passed through, except that
a result column replaces an input column of the same name. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
