"""Native column expressions shared by the operators. None of them leaves the JVM."""
