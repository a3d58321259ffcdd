"""Readers and writers: input tables, topic codecs, Avro files, the archive and serving tables."""
