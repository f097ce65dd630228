"""Reading and writing the stored tables, payloads and feature files."""
