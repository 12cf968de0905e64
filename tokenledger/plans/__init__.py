"""Multi-step batch plans: publishing, the hourly refresh, storage and incremental upkeep."""
