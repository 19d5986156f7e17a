"""Readers and writers: input tables, feed messages, the archive, result stores."""
