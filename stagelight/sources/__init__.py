"""Readers and writers: landed tables, payload parsers, web-page extractors and stores."""
