"""Statistical models of prices, cancellations and claims. Every function takes clean events."""
