"""Jobs that plan a crawl, turn its captures into queues and feeds, and audit it."""
