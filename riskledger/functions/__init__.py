"""Business rules as reusable column expressions, evaluated in the JVM."""
