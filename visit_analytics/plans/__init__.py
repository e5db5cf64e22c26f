"""End-to-end jobs: open tables from a directory and run an operator."""
