"""Column expressions shared by the jobs: lenient parsing, text normalisation
and calendar arithmetic.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""
