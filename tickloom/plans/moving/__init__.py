"""Moving statistics over archived ticks, and reconciliation of published statistics."""
