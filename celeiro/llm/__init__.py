"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. They read only the columns
they need, so other columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
