"""Models trained on price patterns and market comments."""
