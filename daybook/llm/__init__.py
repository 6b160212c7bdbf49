"""Text corpus preprocessing for language model training.

The operators take a DataFrame with the columns `doc_id` and `text`; extra columns never cause
name collisions. All operators treat null text as empty, accept null as a valid id, process texts
without truncation, and return an empty result for empty input.

Cross-row operators treat rows with the same id and text as one document. Row-wise operators
return one output row per input row.
"""
