"""Storage I/O for landing folders, tables and relational databases."""
