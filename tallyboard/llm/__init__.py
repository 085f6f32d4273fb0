"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Spark handles partitioning, shuffles and joins, while tasks
process Arrow batches of bounded size. Nothing else in the library depends on this package.

Unless documented otherwise, all operators handle edge cases consistently:

* Null text is treated as an empty string, and text is processed in full regardless of length.
* Empty input produces an empty result with the usual schema.
* Added columns overwrite input columns of the same name. All other columns are preserved.
* Duplicate rows get identical results.
"""
