"""Batch jobs that combine sources and operators, report run statistics and write their results."""
