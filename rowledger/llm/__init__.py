"""Training-data operators: tokens, packing, duplicates, quality, toxicity, web pages.

Each module holds one operator with a general interface over DataFrames;
:mod:`rowledger.llm.queries` applies them to the ``documents`` and ``pages``
tables. Nothing outside this package imports it.
"""
