"""Idempotent batch jobs. Each can be rerun after a failure without duplicating or losing rows."""
