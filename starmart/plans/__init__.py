"""Compositions of operators: cleaning of each source, the star build, reports,
data-quality jobs and the full refresh."""
