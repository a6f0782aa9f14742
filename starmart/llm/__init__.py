"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value,
so executors need numpy and pyarrow (and tokenizers for packing) installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
