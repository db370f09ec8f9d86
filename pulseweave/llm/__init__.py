"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise, they
return each input row with additional columns, overwriting input columns of the same name. Some scan their
input more than once, so pass a materialized table rather than the result of an expensive or nondeterministic step.
"""
