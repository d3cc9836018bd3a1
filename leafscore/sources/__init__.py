"""Readers and writers: input tables, export feeds, CSV exchange files, stores."""
