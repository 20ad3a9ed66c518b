"""Text corpus and embedding preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text``, and vectors have
``vec_id`` and ``embedding``. Other columns never affect a result; a pass-through column is overwritten
if an output column has the same name. Nothing else in the library imports this package.
"""
