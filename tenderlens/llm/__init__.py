"""Operators of a training-data pipeline over tables of text documents and web pages.

Each module holds one operator with its general interface, and one query
function of ``(spark, tables_dir)`` that applies it to a stored table.
Nothing else in the library imports this package.
"""
