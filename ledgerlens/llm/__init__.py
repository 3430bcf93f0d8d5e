"""Text preprocessing for language-model training: filtering, deduplication and tokenization.

Documents are rows with a bigint `doc_id` and a string `text`. Operators read no other column, so
extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
