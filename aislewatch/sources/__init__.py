"""Data sources and sinks: tables, message topics, documents and reports."""
