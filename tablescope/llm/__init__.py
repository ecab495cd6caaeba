"""Operators that prepare text for training language models.

Each module holds one operator: a function of DataFrames with its own parameters
and outputs, and a thin query over the stored tables that returns a digest of
them.  Nothing else in the library imports this subpackage.
"""

from tablescope.functions.shipping import ship_by_value

ship_by_value(__name__)
