"""Composite jobs: ingest, features, forecasts and lineups."""
