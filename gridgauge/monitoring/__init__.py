"""Per-service usage, health checks and window archiving for raw gauges and counters."""
