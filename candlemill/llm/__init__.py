"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also read ``source`` or
``lang``. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one result, so duplicate rows produce duplicate results;
* empty input produces an empty result with the usual schema;
* extra columns never affect the result, and are overwritten by output columns of the same name.
"""
