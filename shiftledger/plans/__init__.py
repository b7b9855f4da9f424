"""Jobs: operator pipelines that update a warehouse's tables atomically."""
