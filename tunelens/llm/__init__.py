"""Operators that turn a text corpus into training data for a language model.

Operators take document DataFrames with an integer `doc_id`, `text`, and, where relevant, `lang` and
`source`. Each docstring describes how nulls, duplicate rows and other edge cases are handled. Extra
columns never affect an operator, but a column with the same name as an output is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
