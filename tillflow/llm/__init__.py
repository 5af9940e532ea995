"""Prepare a text corpus for training language models: score, filter, deduplicate, mix, shard and archive it.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise, they preserve all
rows and columns and add their own, replacing input columns of the same name. Any value may be null, texts are never
truncated, and an empty input produces an empty result with the usual output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
