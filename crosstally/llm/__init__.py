"""Prepare text for training language models: filter, deduplicate, tokenize, shard and archive it.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Every operator processes text of any length without truncation and returns an empty result
for empty input. Other columns may have any name: they are passed through or ignored, never read.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
