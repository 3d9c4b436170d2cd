"""Writers: text reports, CSV tables, broker records and merged tables."""
