"""Reading and writing: declared schemas, file formats, stored tables and SQL databases."""
