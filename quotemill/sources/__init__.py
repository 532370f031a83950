"""Readers and writers for the quote service, the raw and processed zones, the catalog and the warehouse."""
