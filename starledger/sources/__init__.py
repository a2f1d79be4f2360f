"""Readers and writers: the raw warehouse tables, CSV datasets and JDBC targets."""
