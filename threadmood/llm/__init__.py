"""Operators that turn a web crawl into training data for language models.

They take tables with an integer ``doc_id`` and a ``text`` (or ``page_id``, ``url`` and ``html``, or
``vec_id`` and ``embedding``). Nothing else in threadmood depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
