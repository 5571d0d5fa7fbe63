"""Operators that prepare text corpora for language model training. Nothing else in the library depends on them.

Documents are rows with a ``text`` column and, for operators that compare documents, an integer ``doc_id``. An operator
either adds columns to its input, overwriting any with the same name, or returns a new DataFrame and ignores columns it
does not use. Text is never truncated, so each task needs memory for a few dozen times the size of the longest document.
"""
