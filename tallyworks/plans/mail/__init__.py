"""Mailbox jobs: archiving, retention and spam filtering."""
