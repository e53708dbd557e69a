"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an id and a text column, processes texts without truncation and
treats null text as empty. `queries` applies each operator to the ``documents`` table. Nothing else
in the library depends on this package.
"""
