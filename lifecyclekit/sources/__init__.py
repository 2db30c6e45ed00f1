"""Table sources, stored intermediate tables and the report sink."""
