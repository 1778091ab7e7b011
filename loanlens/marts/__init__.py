"""The core tables: staged feeds, risk features, the reporting table and its roll-ups."""
