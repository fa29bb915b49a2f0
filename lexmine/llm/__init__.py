"""Text preparation for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Nothing else in the library imports this subpackage. Its operators share these conventions:

* A *word* is a run of characters other than the space and U+0009 to U+000D. Null text is treated as empty.
* IDs are integers and may be duplicated or null: every row is treated as a separate document.
* When an operator returns its input columns, the columns it adds overwrite any with the same name.
  No other input column affects the operator, regardless of its name.
"""
