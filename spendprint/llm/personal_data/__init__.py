"""PII detection and redaction using strict patterns, plus boosted trees that classify ambiguous candidates."""
