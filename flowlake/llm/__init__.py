"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- null text is treated as empty, a null ``doc_id`` is preserved, and text is read in full;
- input rows are processed independently, so duplicate rows produce duplicate results;
- an empty corpus produces an empty result with the usual schema;
- reports ignore all other columns, and operators that return documents pass them through
  regardless of name. The exception is ``n_chars``, which is updated, if present, when the text
  changes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
