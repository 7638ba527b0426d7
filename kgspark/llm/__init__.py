"""Corpus operators: cleaning, deduplicating, labelling and encoding text for model training.

Each module holds one operator with a general function over DataFrames and a job that runs it
over the tables of a folder. Shared conventions:

- NULL text is empty text, unless a function says otherwise.
- Only the id and text columns are read, so other columns, whatever their names, do no harm.
- Work that several passes need is written below the session's shared checkpoint folder.
"""
