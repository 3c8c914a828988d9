"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a folder. The operators read only
the columns they are told to use, so extra columns, whatever their names, are
ignored, and they return the row's key with what they computed.
"""
