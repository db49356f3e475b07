"""LLM training data preparation: archiving, extraction, filtering, deduplication, mixing and example generation.

Documents are rows with an integer `doc_id` and a `text`; web pages have an integer `page_id`, a `url` and `html`.
Vectors have an integer `vec_id`, an `embedding` and a `label`. No operator requires IDs to be unique or non-null. Extra
columns may have any name: operators that return their input columns pass them through, and overwrite only their
documented output columns.

Nothing else in the library depends on this package.
"""
