"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text``. Those named ``with_...`` behave
like ``withColumns``: they return one row per input row, pass other columns through, and overwrite input columns of the
same name. Intermediate tables are written to the session's shared directory, so results survive executor loss.
"""
