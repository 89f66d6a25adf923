"""Prepare a text corpus for language-model training: filter, deduplicate, redact, encode, shard.

Every operator takes and returns DataFrames. Unless documented otherwise, null text is treated as
empty, text is never truncated, duplicate rows get identical results, empty input produces empty
output, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
