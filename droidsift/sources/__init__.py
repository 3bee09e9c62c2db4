"""Readers for stored tables, package folders, archives and rule catalogues."""
