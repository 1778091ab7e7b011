"""Generic, skew-tolerant DataFrame operators with no lending-specific logic."""
