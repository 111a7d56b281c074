"""End-to-end jobs and runners that read a folder of raw tables."""
