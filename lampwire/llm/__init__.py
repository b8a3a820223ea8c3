"""Operators that turn raw pages and documents into language-model training data.

Each module holds one operator on DataFrames and the job that applies it to a
data folder.  Nothing outside this subpackage imports it.
"""
