"""Training, validation, scoring and explainability for the business-card classifier."""
