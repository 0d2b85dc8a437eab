"""Sales reports: the five warehouse rankings and additional sales breakdowns."""
