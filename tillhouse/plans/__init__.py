"""Multi-step jobs: publishing the star schema, refreshing the sales fact table, and the daily run."""
