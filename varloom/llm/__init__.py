"""Operators for preparing text collections and embeddings as training data.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables of a folder. Nothing outside this
package imports it.
"""
