"""Fund jobs: watchlists and net asset value (NAV) normalization."""
