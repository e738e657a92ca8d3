"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is always processed in full;
- a null ``doc_id`` is passed through, and duplicate rows are processed once per occurrence;
- extra columns are ignored by reporting operators and preserved by those that filter or transform,
  regardless of their names;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
Nothing else in the library depends on this package.
"""
