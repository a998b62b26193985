"""Batch jobs that transform raw inputs into profiles, enriched tunes, exports and stored tables."""
