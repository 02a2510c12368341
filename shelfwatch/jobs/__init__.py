"""Restartable batch jobs: each takes its inputs and an output folder, and writes tables or models."""
