"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall regexes generate candidate spans, which may overlap (``candidates``). Boosted trees score each span on its
format and context, and a calibrated threshold per PII kind selects the spans to redact (``model``). Spans that match
a strict format are always selected. Inference runs as a single column expression with no Python UDF or shuffle
(``redaction``). The model is trained on labeled text, by default rule-based synthetic sentences (``examples``).
"""
