"""Column expressions for ring cleaning and planar geometry (all JVM-side)."""
