"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both are nullable, and
duplicate rows are allowed. Operators that add columns overwrite existing columns of the same name
and preserve the rest. Texts, lines and shingles are identified by 64-bit hashes, so "exact" means
up to hash collisions: expect about one colliding pair in a table of six billion rows.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
