"""Small, chart-ready dashboard datasets derived from the analysis results."""
