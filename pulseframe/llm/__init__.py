"""Operators that turn raw text, web pages and embeddings into language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
