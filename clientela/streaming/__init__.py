"""Change-feed transformations, the history stream job and the message-status upsert."""
