"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` (bigint) and a ``text`` column. Either may be null or
duplicated, and additional columns may have any name. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
