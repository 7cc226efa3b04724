"""Column expressions and the page pass that the operators are built from."""
