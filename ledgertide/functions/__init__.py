"""Column-level functions: decoding, text rules, time handling and JSON export."""
