"""Column expressions for text, HTML, line file formats, URLs, time and checksums."""
