"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and follow these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Reports contain only the operator's own columns, so extra input columns are ignored and cannot cause name clashes.
  Functions that return documents pass all input columns through unchanged.
- IDs may be duplicated or null. Each operator documents how it handles duplicate rows, ties and null IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
