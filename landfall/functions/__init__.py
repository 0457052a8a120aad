"""Column expressions shared by the operators: null spellings, strict number
parsing, CSV record parsing and word tokenisation.  All of them are built-in
Spark expressions, so they run inside whole-stage code generation."""
