"""Reading stored tables and landed feed payloads, and parsing feed formats."""
