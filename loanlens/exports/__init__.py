"""File exports for credit bureaus and auditors."""
