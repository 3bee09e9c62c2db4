"""Compositions of operators into analyses, reports and ingest plans."""
