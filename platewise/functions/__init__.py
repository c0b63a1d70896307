"""Column expressions shared by the jobs: payload parsing, time parsing, exact money."""
