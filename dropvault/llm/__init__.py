"""Prepare text corpora for language model training: filtering, deduplication, decontamination and tokenization.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need only
NumPy, PyArrow, xxhash, regex and the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
