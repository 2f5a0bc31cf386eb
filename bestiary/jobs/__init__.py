"""Batch jobs that change the warehouse: loads, rebuilds, upserts, repairs and exports."""
