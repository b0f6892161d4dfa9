"""Column expressions shared by the jobs; each returns a Spark Column."""
