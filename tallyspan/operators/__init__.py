"""DataFrame transformations.

The operators share three input schemas:

* documents have ``doc_id`` and ``text``, with one line per document;
* labelled records have ``record_id`` and ``label``;
* points have a unique ``id`` (bigint) and ``vec`` (array<double>), as returned by
  ``filter_valid_points``.

``by`` lists the grouping columns. Groups are processed independently, and null is a valid key.
"""
