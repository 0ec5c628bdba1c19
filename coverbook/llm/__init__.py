"""Text preprocessing for language model training: document extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, or of pages with ``page_id``, ``url`` and
``html``. Operators that add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors need NumPy and Arrow but don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
