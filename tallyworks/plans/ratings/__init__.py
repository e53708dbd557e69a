"""Viewer and rating jobs: loading, splitting, market basket analysis and Bayesian inference."""
