"""Host monitoring jobs: recent gauge metrics and CPU load distributions."""
