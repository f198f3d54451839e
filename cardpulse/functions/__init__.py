"""Column expressions used inside the operators: method classes, date and
time parsing, money and JSON helpers.  All are built-in Spark functions, so
they run inside whole-stage code generation."""
