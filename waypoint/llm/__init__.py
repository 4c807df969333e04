"""Preparing text for language-model training: chat logs, web addresses, documents.

Each module holds one operator on DataFrames; `queries` applies every operator
to the tables of a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Python workers on the executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
