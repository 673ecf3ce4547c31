"""Preprocess text corpora and chats for language model training.

Operators take and return DataFrames. *Documents* are any rows with an integer ``doc_id`` and a ``text`` column. Both
may contain nulls and duplicates. When an operator passes input columns through, output columns replace input columns
of the same name. ``queries`` binds the operators to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
