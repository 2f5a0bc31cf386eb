"""Operators that turn web pages and documents into training data for language models.

Documents have the columns `doc_id` and `text`; pages have `page_id`, `url` and `html`. Ids are integers.
Each operator reads only the columns it names, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
