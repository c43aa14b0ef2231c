"""Operators for preparing text corpora for language-model training: quality
rules, de-duplication, extraction, tokenising, mixing and search. Nothing
else in the library depends on this subpackage."""
