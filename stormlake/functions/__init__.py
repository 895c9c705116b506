"""Column expressions shared by the operators: number and time grammars, geometry, classes."""
