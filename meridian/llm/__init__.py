"""Text operators for preparing training corpora: fingerprints, personal data,
tokens, duplicate removal, address rules, packing, toxicity and chat formatting.

Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# functions of this package travel to the executors by value; they need not have it installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])
