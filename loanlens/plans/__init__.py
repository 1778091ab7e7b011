"""Jobs that keep stored tables up to date: full builds, incremental merges and restart handling."""
