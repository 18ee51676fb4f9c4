"""PII tagging, masking and redaction."""
