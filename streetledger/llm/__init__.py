"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- `doc_id` may be null or duplicated, and every row is still treated as a document;
- other columns pass through unchanged, unless replaced by an output column of the same name.

Nothing else in the library depends on this subpackage.
"""
