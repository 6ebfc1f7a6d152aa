"""DataFrame-to-DataFrame operators that are independent of the storage layer."""
