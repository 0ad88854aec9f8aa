"""Insurance portfolio analytics. Every function takes cleaned events and returns a DataFrame."""
