"""Screen names against the watchlists and analyse payment screening hits."""
