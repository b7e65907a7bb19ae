"""Preparation of text corpora for language-model training.

Each module holds one operator on text tables with its query function
``(spark, folder) -> DataFrame``.  The rest of the library does not import
this package.
"""
