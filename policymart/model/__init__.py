"""Transformations from raw policy events to the star schema, its marts and the standard reports."""
