"""Operators that prepare a text corpus for training language models.

A document table has `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- ids may be null or duplicated, and duplicate rows are preserved;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. When they are passed through, an output column overwrites any
  input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
