"""Data access and storage: raw tables, CSV exports, the warehouse and scratch space."""
