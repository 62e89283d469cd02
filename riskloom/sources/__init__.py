"""Readers, declared schemas, the message-log codec and table writers."""
