"""End-to-end plans: the workload's shared intermediate tables and the named queries."""
