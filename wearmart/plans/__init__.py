"""Batch jobs that apply operators to warehouse tables. Each documents its behaviour on rerun."""
