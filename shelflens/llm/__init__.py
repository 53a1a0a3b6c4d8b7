"""Operators that prepare a text corpus for training language models.

A document table has an integer ``doc_id`` and a ``text`` column. Other columns pass through every operator
unchanged, unless the operator adds a column with the same name. Operators that compare documents scan
their input more than once, so pass them a materialized table rather than an expensive query plan.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
