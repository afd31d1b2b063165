"""Restartable batch jobs that read sources, apply operators and keep stored tables up to date."""
