"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators are DataFrame transformations. They select input columns by name (``doc_id``, ``text``,
``source``, ``url``, ...) and are unaffected by extra columns, regardless of their names. Reporting operators
return a fixed schema; operators that filter or rewrite documents preserve their input columns.
Nothing else in the library depends on this subpackage.
"""
