"""DataFrame transformations that operate on all tickers at once."""
