"""Bronze schemas, readers, message validation and table writers."""
