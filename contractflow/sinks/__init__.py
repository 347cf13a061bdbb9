"""Data sinks: tables with atomic writes, CSV exports, relational databases and audit logs."""
