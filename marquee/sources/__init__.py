"""Landed feeds: declared schemas, flattening into raw title rows, CSV and keyed stores."""
