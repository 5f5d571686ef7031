"""Column expressions shared by loaders, builders and reports."""
