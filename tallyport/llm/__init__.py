"""Operators that prepare a corpus of documents for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators handle edge cases the same way:

* null text is treated as an empty string, and long text is never truncated;
* every input row gets its own result, even if its ``doc_id`` is null or the row is a duplicate;
* an empty corpus produces an empty result with the usual schema;
* extra columns, whatever their names, are ignored by reports and passed through by filters.
"""

from pyspark import cloudpickle

import tallyport

# Pickle by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(tallyport)
