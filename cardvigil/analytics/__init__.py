"""Fraud analytics for investigators and rule owners: summaries, cases, rule tuning and early warnings."""
