"""Composed jobs (enrichment, normalisation, publication) and the named job catalogue."""
