"""Preparing text corpora for language-model training, one module per operator.

Each module offers a general operator on DataFrames and thin jobs that take
``(spark, root)`` and apply it to the whole ``documents``,
``conversations`` or ``embeddings`` table below a data root. Nothing else
in the library imports this package.
"""
