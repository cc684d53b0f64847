"""Operators that prepare documents for training language models.

Code that runs inside tasks is shipped to the Python workers by value, so executors need
nothing but PySpark and the libraries it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
