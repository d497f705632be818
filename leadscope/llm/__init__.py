"""Training-data operators: text cleaning, deduplication, scoring and tokenisation at corpus scale.

Every operator takes and returns DataFrames.  ``documents`` means a table with
at least ``doc_id`` and ``text``; other columns pass through untouched and may
have any name.  ``jobs`` holds the named jobs over a folder of tables.
"""
