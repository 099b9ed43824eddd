"""Multi-step jobs: publishing reports, deriving test tables, rebalancing rounds."""
