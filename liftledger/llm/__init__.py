"""Operators that prepare text corpora for training language models.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and guarantee:

- Each input row produces one output row, so duplicates are preserved and empty input gives empty
  output.
- Output columns overwrite input columns of the same name. All other columns pass through,
  regardless of their names.

Python task code is pickled by value, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
