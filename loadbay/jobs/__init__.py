"""Entry points for end-to-end jobs that read, write, quarantine and report on data."""
