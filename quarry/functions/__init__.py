"""Column expressions shared by the jobs: tokenisers, user-agent rules, statistics helpers."""
