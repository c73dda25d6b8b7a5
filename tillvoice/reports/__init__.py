"""Dashboard and analyst reports over the curated tables."""
