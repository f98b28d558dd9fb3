"""Training data preparation for language models: cleaning, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and texts are always processed in full.
* Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
* Operators that add columns overwrite input columns of the same name and preserve the rest.
* Intermediate tables are written to ``spark.checkpoint.dir`` to tolerate executor loss.
"""
