"""Column expressions.  Everything here stays inside the JVM and whole-stage codegen."""
