"""Reusable relational steps: checked broadcasts, lookups, ranking and statistics."""
