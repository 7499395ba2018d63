"""Keep the internal watchlists in sync with the sanctions feed."""
