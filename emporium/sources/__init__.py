"""Reading and loading the store's tables."""
