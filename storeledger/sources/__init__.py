"""Readers and writers: raw exports in, cleaned and warehouse tables out."""
