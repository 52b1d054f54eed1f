"""Training, scoring and evaluation of the churn and hazard models."""
