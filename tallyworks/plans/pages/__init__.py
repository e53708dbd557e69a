"""Tables extracted from fetched web pages."""
