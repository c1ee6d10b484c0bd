"""Multi-step write plans: batch saves, imports, clean snapshots and the scheduled refresh."""
