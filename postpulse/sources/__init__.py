"""Readers and writers: declared-schema table scans, parsed responses, CSV exports, snapshots."""
