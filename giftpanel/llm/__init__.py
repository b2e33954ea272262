"""Operators that prepare a text corpus for training a language model.

``giftpanel.llm.queries`` applies each of them to a data folder. Nothing else in the library imports this package.

Operators expect documents with ``doc_id`` (an integer) and ``text``. They read only their documented columns, so
extra columns can have any name. Operators that filter or rewrite documents preserve all input columns.
"""

from giftpanel.runtime.session import register_module_by_value

register_module_by_value(__name__)
