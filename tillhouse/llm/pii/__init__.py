"""Detect and redact PII using weak supervision and only Spark SQL expressions.

Regex patterns generate candidate spans (:mod:`kinds`). Regex, gazetteer and context labeling functions vote on each
candidate (:mod:`labelers`). The corpus is aggregated into a bounded table of counts per vote combination, from which
expectation-maximisation estimates each labeling function's accuracy; the inferred labels then train the span classifier
(:mod:`model`). Detection and redaction are row-level expressions (:mod:`spans`), so they need no shuffle and no Python
on the executors.
"""
