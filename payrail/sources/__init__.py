"""Readers and writers: tables, the request feed, the event log and the commit store."""
