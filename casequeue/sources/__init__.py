"""Readers of the landed tables, the landing-CSV parser and the stored-table format."""
