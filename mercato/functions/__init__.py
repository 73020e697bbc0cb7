"""Column expressions shared by the jobs (masking, exact ratios, local time)."""
