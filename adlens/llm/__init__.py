"""Training-data operators: quality, near duplicates, secrets, mixing, packing and archives.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them to the tables of a data-set folder.  Nothing else in
the library imports this subpackage.

Tasks carry the Python functions that they run, so executors need this
package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
