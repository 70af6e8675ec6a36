"""Landed payload tables: schemas, acceptance, latest-fetch selection and snapshots."""
