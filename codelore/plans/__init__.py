"""Multi-step jobs that read from storage and write tables, indexes or models back to it."""
