"""Operators that prepare a text corpus for training language models.

The price jobs do not depend on this package; it only reuses their general-purpose helpers.
"""

from pricetrail.session import pickle_module_by_value

pickle_module_by_value(__name__)
