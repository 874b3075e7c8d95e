"""Query plan patterns that keep results exact and work distributed under key skew."""
