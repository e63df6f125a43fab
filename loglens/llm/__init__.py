"""Operators that turn crawled text into training data.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. All of them accept nulls, empty and very long texts,
repeated rows, empty tables and extra columns; each docstring states what such
rows give. Columns that an operator adds replace columns of the same name.
"""
