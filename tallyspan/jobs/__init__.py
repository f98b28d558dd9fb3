"""End-to-end jobs that read files and return a report. Run them with ``python -m tallyspan``."""
