"""Batch jobs that write to an output directory. Each can be interrupted at any point and safely rerun."""
