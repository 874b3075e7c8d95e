"""Column expressions for JSON payloads, request fields, timestamps and monetary amounts."""
