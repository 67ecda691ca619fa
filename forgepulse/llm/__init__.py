"""Operators that prepare text corpora for language model training.

A **documents** DataFrame has an integer ``doc_id`` column and a ``text`` column. Other columns pass
through the operators unchanged, regardless of name, except that an output column replaces an input
column of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
