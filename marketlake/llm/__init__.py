"""Training-data operators: clean, label, deduplicate and tokenise a text corpus.

Each module holds one operator on DataFrames and the job that applies it to a
corpus folder.  Nothing else in the library imports this package.
"""
