"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as empty. Other
columns are ignored regardless of their names, and operators that return documents pass them through unchanged.
"""
