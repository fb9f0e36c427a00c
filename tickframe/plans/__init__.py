"""Restartable jobs that read from one store and write to another."""
