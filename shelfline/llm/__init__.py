"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators pass through all other
input columns and overwrite any that share a name with an output column. Empty input produces empty output.
"""

from shelfline.session import register_module_by_value

register_module_by_value(__name__)
