"""Column expressions that define the library's null, numeric and date semantics."""
