"""Operators that prepare a corpus for language model training. Nothing else in the library depends on them.

Unless an operator states otherwise, documents are rows with `doc_id` and `text` columns. Other columns are ignored
regardless of name, and filters pass them through unchanged. Null text is treated as empty, text is never
truncated, and an empty input produces an empty result.
"""

from ebbline.session import register_pickle_by_value

register_pickle_by_value(__name__)
