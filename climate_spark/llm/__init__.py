"""Operators for preparing language-model training text.

Each module holds one operator and the job that applies it to a folder of
tables. Every operator takes a DataFrame with an id and a text column, reads
no other column, treats a null text as an empty one, and returns an empty
result with the same columns for an empty table.
"""
