"""Table readers with declared schemas, stored tables, corpus adapters and fetching."""
