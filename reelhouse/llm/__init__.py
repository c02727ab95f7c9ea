"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
:mod:`reelhouse.llm.jobs` runs them over the tables of a folder. Nothing else in the
library depends on this subpackage.
"""
