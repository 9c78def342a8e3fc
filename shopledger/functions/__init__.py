"""Column expressions for JSON, numbers, timestamps, phone numbers and names. All run in the JVM."""
