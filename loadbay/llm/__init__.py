"""Text corpus preprocessing for language model training.

Text operators take DataFrames with an integer ``doc_id`` and a ``text`` column; vector operators
take ``vec_id`` and ``embedding``. ``queries`` applies each operator to a full table. Nothing else
in the library depends on this package.
"""
