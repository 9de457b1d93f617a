"""End-to-end jobs, from input tables or folders to stored results. Each is safe to rerun."""
