"""Text corpus preparation for language models: archive, extract, filter, deduplicate, mix and tokenize.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and ``html``.
Operators accept full texts of any length, treat null text as empty and return an empty result for empty input.
Extra columns are ignored regardless of name; operators that return the input documents pass them through unchanged.
Nothing else in the library depends on this package.
"""
