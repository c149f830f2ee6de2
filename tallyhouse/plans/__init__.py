"""Scheduled batch jobs: cleaning, reporting, full refresh and exports."""
