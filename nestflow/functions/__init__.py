"""Column-level functions: text repair for Python-literal cells and name forms."""
