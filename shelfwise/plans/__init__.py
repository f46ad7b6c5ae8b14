"""End-to-end jobs. Each reads from and writes to storage, so it can be rerun independently."""
