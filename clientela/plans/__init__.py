"""Campaign audiences, campaign definitions, publishing jobs, one-pass analytics and backfill."""
