"""Predictive models for ledger history. Spark aggregates the ledger, and the models are fitted on the aggregates."""
