"""Row-level column expressions shared by batch jobs, streaming jobs and request scoring."""
