"""Detect and redact PII and secrets using only Spark SQL expressions.

`candidates` generates overlapping spans, `features` extracts their format and context features, `model` scores
them with calibrated boosted trees, and `redaction` selects and replaces them.
"""
